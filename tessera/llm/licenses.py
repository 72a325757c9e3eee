"""License notices in texts, found by conditional compression.

The text around each word that notices use is compressed twice for each known notice: alone, and
with the notice as a raw dictionary. Notices are tried in the order of the size that they save. The first
is taken whose wording is confirmed: the words that are missing or added are reported, and too many of
them rule a notice out. Of notices that save about as much, the one with the fewest such words wins. The text before and after a notice is searched for further ones. Full license
texts are found in the same way, around the words that they begin with.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_documents

#: Common short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0.",
}
_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_FREE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published
by the Free Software Foundation, either version {} of the License, or (at your option) any later version. This program is
distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {} for more details."""
#: Full texts of licenses that are copied whole, and the usual file headers of longer ones, without the copyright line.
TEXTS = {
    "AGPL-3.0": _FREE.format("Affero General Public License", "3", "Affero General Public License"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.""",
    "BSD-2-Clause": f"{_CONDITIONS} {_WARRANTY}",
    "BSD-3-Clause": f"""{_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission. {_WARRANTY}""",
    "GPL-2.0": _FREE.format("General Public License", "2", "General Public License"),
    "GPL-3.0": _FREE.format("General Public License", "3", "General Public License"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED
"AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "LGPL-2.1": _FREE.format("Lesser General Public License", "2.1", "Lesser General Public License"),
    "LGPL-3.0": _FREE.format("Lesser General Public License", "3", "Lesser General Public License"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
}
_HINT = r"(?i)licen[cs]e"
#: Line breaks and comment marks may stand between the words.
_TEXT_HINT = r"(?i)permission\W+(?:is\W+hereby|to\W+use)|redistribution\W+and\W+use|free\W+software\W+you\W+can|version\W+2\.0\W+the\W+license"
#: Notices that save at least this share of what the best one saves are compared with it word by word.
_CLOSE = 0.9
_WORD = re.compile(r"[\w-]+(?:\.\w+)*")
FOUND = "struct<license: string, start: int, end: int, saved: double, missing: array<string>, added: array<string>>"


@cache
def _compressors(notices: tuple[str, ...]) -> list[zstandard.ZstdCompressor]:
    raw = zstandard.DICT_TYPE_RAWCONTENT
    return [zstandard.ZstdCompressor(), *(zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(n.lower().encode(), dict_type=raw)) for n in notices)]


def _search(text: str, low: int, high: int, notices: dict[str, str], most_differing: float) -> Iterator[dict]:
    """All notices between two places of ``text``, in order."""
    block = text[low:high]
    words = [(m.start(), m.end(), m[0].lower()) for m in _WORD.finditer(block)]
    if not words:
        return
    alone, *given = (len(c.compress(block.lower().encode("utf-8", "replace"))) for c in _compressors(tuple(notices.values())))
    best, least = None, 0
    for size, (name, notice) in sorted(zip(given, notices.items(), strict=True), key=lambda x: x[0]):
        if alone - size <= least:
            break
        wanted = [m[0].lower() for m in _WORD.finditer(notice)]
        most = most_differing * len(wanted)
        longest = SequenceMatcher(None, wanted, [w[2] for w in words], autojunk=False).find_longest_match()
        # Only words around the longest common run, as another notice may share some of the wording.
        skip = max(0, longest.b - longest.a - int(most))
        near = words[skip : longest.b - longest.a + len(wanted) + int(most)]
        same = [b for b in SequenceMatcher(None, wanted, [w[2] for w in near], autojunk=False).get_matching_blocks() if b.size]
        if not same:
            continue
        first, last = same[0].b, same[-1].b + same[-1].size
        hit = {b.a + i for b in same for i in range(b.size)}, {b.b + i for b in same for i in range(b.size)}
        missing = [w for i, w in enumerate(wanted) if i not in hit[0]]
        added = [near[i][2] for i in range(first, last) if i not in hit[1]]
        differing = len(missing) + len(added)
        if differing <= most and (best is None or differing < best[0]):
            least = least or _CLOSE * (alone - size)
            best = differing, {"license": name, "start": low + near[first][0], "end": low + near[last - 1][1], "saved": 1 - size / alone, "missing": missing, "added": added}
    if best:
        yield from _search(text, low, best[1]["start"], notices, most_differing)
        yield best[1]
        yield from _search(text, best[1]["end"], high, notices, most_differing)


def find_notices(text: str, notices: dict[str, str], most_differing: float = 0.2, hint: str = _HINT) -> Iterator[dict]:
    """License notices in ``text`` around the words that match ``hint``, in order. Overlapping finds
    of one notice are one."""
    reach, done = 2 * max(map(len, notices.values())), 0
    for word in re.finditer(hint, text):
        if word.start() < done:
            continue
        for found in _search(text, max(done, word.start() - reach), word.end() + reach, notices, most_differing):
            done = found["end"]
            yield found


def find_licenses(text: str, notices: dict[str, str], texts: dict[str, str]) -> list[dict]:
    """Short notices and full license texts in ``text``, in order."""
    full = list(find_notices(text, texts, hint=_TEXT_HINT)) if texts else []
    short = [n for n in find_notices(text, notices) if not any(f["start"] < n["end"] and n["start"] < f["end"] for f in full)] if notices else []
    return sorted(full + short, key=lambda n: n["start"])


def license_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, id_col: str = "doc_id", text_col: str = "text", texts: dict[str, str] = TEXTS) -> DataFrame:
    """One row for each notice or full license text found in ``docs``: the id, ``license``, ``start`` and ``end`` in
    characters, ``saved`` (share of the size that knowing the notice saves), and the words
    ``missing`` and ``added``. Null and empty texts have no notice; repeated rows are reported each."""

    @F.arrow_udf(f"array<{FOUND}>")
    def find(column: pa.Array) -> pa.Array:
        words = pa.list_(pa.string())
        found = pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("saved", pa.float64()), ("missing", words), ("added", words)])
        return pa.array([find_licenses(t.as_py() or "", notices, texts) for t in column], pa.list_(found))

    hinted = docs.where(F.col(text_col).rlike(_HINT) | F.col(text_col).rlike(_TEXT_HINT)).select(id_col, F.col(text_col).alias("text"))
    return hinted.select(id_col, F.explode(find("text")).alias("found")).select(id_col, "found.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in ``documents``."""
    return license_notices(read_documents(spark, folder))
