"""Operations for preparing training text: filtering, deduplication, decontamination, tokens."""
