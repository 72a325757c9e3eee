"""Token counts under a unigram piece vocabulary.

Texts are cut into words where no piece can cross; spaces and line ends are parts of words or words of
their own. The best split of a word into pieces is found by dynamic programming from its start, so
words with a common prefix share all scores up to its end. The distinct words are inserted in a trie,
each of its nodes is scored once, and the nodes where words end keep the counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_documents
from tessera.llm.seams import Seams

#: Stands for a space. Each text begins with one.
SPACE = "▁"
#: Words whose counts a task remembers before it starts anew.
REMEMBERED = 500_000


def vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model file, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


def trie_of(words: Iterable[tuple[str, object]]) -> dict:
    """Nested dictionaries by letter; the value of a word is under the empty letter."""
    trie: dict = {}
    for word, value in words:
        node = trie
        for letter in word:
            node = node.setdefault(letter, {})
        node[""] = value
    return trie


def count_pieces(words: Iterable[str], pieces: dict, unknown: float, before: str = SPACE) -> dict[str, int]:
    """Tokens of the best split of each word with ``before`` in front; ``pieces`` is a trie of scores. Ties go to the split with
    fewer tokens. A character that is no piece may also count as its UTF-8 bytes, each with the
    score ``unknown``."""
    counts = {}
    # Per node: the pieces begun before it that may go on, each with the best score and minus the
    # tokens at its start. The last one begins here.
    begun = [(pieces, 0.0, 0)]
    for letter in before:
        begun = _further(begun, letter, pieces, unknown)
    stack = [(trie_of((w, w) for w in words), begun)]
    while stack:
        node, begun = stack.pop()
        for letter, below in node.items():
            if letter:
                stack.append((below, _further(begun, letter, pieces, unknown)))
            else:
                counts[below] = -begun[-1][2]
    return counts


def _further(begun: list[tuple[dict, float, int]], letter: str, pieces: dict, unknown: float) -> list[tuple[dict, float, int]]:
    """One letter on."""
    after, best, tokens = [], None, 0
    for piece, score, count in begun:
        if (piece := piece.get(letter)) is not None:
            after.append((piece, score, count))
            if (own := piece.get("")) is not None:
                own += score
                if best is None or own > best or (own == best and count - 1 > tokens):
                    best, tokens = own, count - 1
    if "" not in pieces.get(letter, ()):
        size = len(letter.encode("utf-8", "surrogatepass"))
        own = begun[-1][1] + size * unknown
        if best is None or own > best or (own == best and begun[-1][2] - size > tokens):
            best, tokens = own, begun[-1][2] - size
    after.append((pieces, best, tokens))
    return after


def token_count(text: Column, pieces: dict[str, float]) -> Column:
    """Tokens of the best split of a whole text, white space included. Null and empty texts have
    none."""
    unknown, seams = min(pieces.values()) - 10, Seams(pieces)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        known: dict[str, int] = {}
        trie = trie_of(pieces.items())
        totals = [0] * len(texts)
        held: list[tuple[int, list[str]]] = []

        def add_up() -> None:
            if len(known) > REMEMBERED:
                known.clear()
            known.update(count_pieces({w for _, words in held for w in words}.difference(known), trie, unknown, before=""))
            for i, words in held:
                totals[i] += sum(map(known.__getitem__, words))
            held.clear()

        size = 0
        for i, text in enumerate(texts):
            text = text.as_py()
            for words in seams.parts(SPACE + text.replace(" ", SPACE)) if text else ():
                held.append((i, words))
                size += len(words)
                if size > 400_000:
                    add_up()
                    size = 0
        add_up()
        return pa.array(totals, pa.int64())

    return count(text)


def with_token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``n_tokens``; a column of that name is replaced."""
    return docs.withColumn("n_tokens", token_count(F.col("text"), vocabulary(model_file)))


def document_token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every row of ``documents``. The vocabulary is ``piece_bpe_32k.model`` in the folder
    named by ``TOKENIZER_DIR``, unless another file is given."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_token_counts(read_documents(spark, folder), model_file).select("doc_id", "n_tokens")
