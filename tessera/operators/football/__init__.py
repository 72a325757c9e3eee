"""Football feed: match headers and on-ball events to player facts, ratings and chemistry."""
