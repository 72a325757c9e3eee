"""Encoding and decoding with the pieces of a SentencePiece vocabulary, as relations.

Texts are cut into words where no piece can cross. Each distinct word is encoded once. Its substrings,
no longer than the longest piece, are equi-joined to the piece table; the matches are the edges of a
lattice. They are grouped by word, and a fold over them in order of their ends keeps the best split up
to each end (Viterbi). A character that is no piece gives the pieces of its bytes. Very long words
would make large lattices; they are encoded where they are met, by the same rule.

Neighbouring documents make blocks of about equal size, and each word is sent to the blocks that have
it. A word that a block lacks, because its rows were dealt anew after a failure, is encoded on the spot.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import give_back_memory, read_documents
from tessera.llm.seams import Seams
from tessera.llm.words import in_portions, numbered

SPACE = "▁"
#: Characters of the longest word that is encoded by joins.
LONGEST = 48
#: Bytes of text in one block.
BLOCK = 16 << 20


def read_pieces(spark: SparkSession, model_file: str) -> tuple[DataFrame, list[int]]:
    """Piece table (``piece``, ``id``, ``score``) and the ids of the 256 byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    rows = [(model.id_to_piece(i), i, model.get_score(i)) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return spark.createDataFrame(rows, "piece string, id int, score double"), [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]


def _spaced(texts: pa.Array) -> pa.Array:
    """``texts`` as the vocabulary spells them: each space, and one before the text, is a ``▁``."""
    texts = texts.cast(pa.large_string())
    mark, none = (pa.scalar(x, pa.large_string()) for x in (SPACE, ""))
    return pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(mark, pc.replace_substring(texts, " ", SPACE), none))


def best_split(word: str, pieces: dict[str, tuple[int, float]], byte_ids: list[int]) -> list[int]:
    """Ids as :func:`encode_words` gives them, in time that grows with the length of ``word``;
    ``pieces`` has the id and the score of each piece."""
    longest, unknown = max(map(len, pieces)), min(score for _, score in pieces.values()) - 10
    scores, sizes = [0.0], [0]
    for end in range(1, len(word) + 1):
        best, chosen = None, 0
        for size in range(1, min(end, longest) + 1):
            piece = word[end - size : end]
            if piece in pieces:
                score = scores[end - size] + pieces[piece][1]
            elif size == 1:
                score = scores[end - 1] + unknown * len(piece.encode())
            else:
                continue
            if best is None or score > best:
                best, chosen = score, size
        scores.append(best)
        sizes.append(chosen)
    ids, end = [], len(word)
    while end:
        piece = word[end - sizes[end] : end]
        ids += [pieces[piece][0]] if piece in pieces else [byte_ids[b] for b in reversed(piece.encode())]
        end -= sizes[end]
    return ids[::-1]


def encode_words(words: DataFrame, pieces: DataFrame, byte_ids: list[int]) -> DataFrame:
    """``words`` has the column ``word`` and no row twice; adds ``ids``, the pieces of the split with
    the highest sum of scores. Of equal splits, the one whose last piece is shortest stays."""
    own = words.columns
    longest, least = pieces.agg(F.max(F.length("piece")), F.min("score")).first()
    ends = words.select(*own, F.explode(F.sequence(F.lit(1), F.length("word"))).alias("end"))
    parts = ends.select(*own, "end", F.explode(F.sequence(F.lit(1), F.least("end", F.lit(longest)))).alias("size"))
    parts = parts.withColumn("piece", F.expr("substring(word, end - size + 1, size)"))
    found = parts.join(F.broadcast(pieces), "piece", "left").where("id is not null or size = 1")
    # A character that is no piece is carried as its negative code point and spelled at the end.
    edges = found.select(*own, "end", "size", F.coalesce("id", -F.ascii("piece")).alias("id"),
                         F.coalesce("score", (least - 10) * F.octet_length("piece")).alias("score"))
    listed = ", ".join(f"`{c}` {t}" for c, t in words.dtypes)
    lattice = edges.mapInArrow(_gathered, f"{listed}, edges array<array<struct<size: int, id: int, score: double>>>")
    # Element e of the state is the last piece of the best split of the first e characters; its size
    # is negative, so that the shortest of equal ones is the greatest and leads back to its start.
    fold = """aggregate(edges, array(struct(0D as score, 0 as size, 0 as id)), (best, ending) -> array_append(best,
            array_max(transform(ending, e -> struct(best[size(best) - e.size].score + e.score as score, -e.size as size, e.id as id)))),
        best -> reverse(aggregate(best, struct(size(best) - 1 as at, cast(array() as array<int>) as ids),
            (s, _) -> if(s.at = 0, s, struct(s.at + best[s.at].size as at, array_append(s.ids, best[s.at].id) as ids)), s -> s.ids)))"""
    split = lattice.select(*own, F.expr(fold).alias("ids"))
    spelled = F.flatten(F.transform("ids", lambda i: F.when(i > 0, F.array(i)).otherwise(_spelled(-i, byte_ids))))
    return split.withColumn("ids", F.when(F.array_min("ids") <= 0, spelled).otherwise(F.col("ids")))


def _spelled(point: Column, byte_ids: list[int]) -> Column:
    """Ids of the UTF-8 bytes of a code point."""
    tail = lambda shift: F.shiftright(point, shift).bitwiseAND(63) + 128
    values = (F.when(point < 0x80, F.array(point))
              .when(point < 0x800, F.array(F.shiftright(point, 6) + 0xC0, tail(0)))
              .when(point < 0x10000, F.array(F.shiftright(point, 12) + 0xE0, tail(6), tail(0)))
              .otherwise(F.array(F.shiftright(point, 18) + 0xF0, tail(12), tail(6), tail(0))))
    return F.transform(values, lambda b: F.get(F.lit(byte_ids), b))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each word with its edges, listed by the character they end at. The broadcast join leaves the edges of a
    word together and in order, so they need no shuffle or sort."""
    rest: pa.Table | None = None
    for batch in chain(batches, [None]):
        tables = [t for t in (rest, None if batch is None else pa.Table.from_batches([batch])) if t is not None and len(t)]
        if not tables:
            continue
        table = pa.concat_tables(tables).combine_chunks()
        word = table.column("word").combine_chunks()
        new = pc.not_equal(word.slice(1), word.slice(0, len(word) - 1)).to_numpy(zero_copy_only=False)
        for name in ("blocks", "bits"):
            if name in table.column_names:
                new |= np.diff(table.column(name).to_numpy()) != 0
        starts = np.concatenate([[0], np.flatnonzero(new) + 1])
        cut = int(starts[-1]) if batch is not None else len(table)  # the last word may go on
        rest = table.slice(cut)
        starts = starts[:-1] if batch is not None else starts
        if len(starts):
            edges = table.select(["size", "id", "score"]).slice(0, cut).to_struct_array().combine_chunks()
            ends = table.column("end").to_numpy()[:cut]
            first = np.append(True, ends[1:] != ends[:-1])
            first[starts] = True
            first = np.flatnonzero(first)
            ending = pa.ListArray.from_arrays(pa.array(np.append(first, cut), pa.int32()), edges)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(first, np.append(starts, cut)), pa.int32()), ending)
            own = table.drop_columns(["end", "size", "id", "score"]).take(starts).combine_chunks()
            yield from own.append_column("edges", lists).to_batches()


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK) -> DataFrame:
    """Per row of ``docs``: its id and ``token_ids``. A null text has null, an empty one no tokens. As
    in the vocabulary, a space and the character ``▁`` are the same. An empty table gives an empty
    result."""
    spark = docs.sparkSession
    pieces, byte_ids = read_pieces(spark, model_file)
    table = {r.piece: (r.id, r.score) for r in pieces.collect()}
    seams = Seams(table)
    # Neighbouring rows make a block, so a word that is frequent there is sent to it once.
    place, low = F.monotonically_increasing_id(), (1 << 33) - 1
    partition = F.shiftright(place, 33)
    sizes = docs.select(F.octet_length(text_col).alias("size"), partition.alias("partition"))
    size, count, last = sizes.agg(F.sum("size"), F.count("*"), F.max("partition")).first()
    rows = max(1, count * block_bytes // (size or 1))
    block = (F.floor(place.bitwiseAND(F.lit(low)) / rows) * ((last or 0) + 1) + partition).cast("int").alias("block")
    texts = docs.select(block, F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of each block, but for very long ones."""
        for batch in batches:
            blocks, low = batch["block"].to_numpy(), 0
            for portion in in_portions(batch["text"], 1 << 20):
                words, ends = seams.words(_spaced(portion))
                number, distinct = numbered(words)
                block, place = np.unique(blocks[low : low + len(portion)], return_inverse=True)
                low += len(portion)
                pairs = np.unique(np.repeat(place, np.diff(ends)) * len(distinct) + number)
                short = pc.less_equal(pc.utf8_length(distinct), LONGEST).to_numpy(zero_copy_only=False)
                pairs = pairs[short[pairs % len(distinct)]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block[pairs // len(distinct)], pa.int32()), distinct.take(pa.array(pairs % len(distinct))).cast(pa.string())], ["block", "word"])
            give_back_memory()

    pairs = texts.where("text != ''").select("block", "text").mapInArrow(listed, "block int, word string")
    # A bit for each block that has the word; 64 blocks share one row.
    words = pairs.groupBy("word", F.expr("block div 64").alias("blocks")).agg(F.bit_or(F.expr("shiftleft(1L, block % 64)")).alias("bits"))

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Word lists for each block, compressed."""
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if held and (batch is None or sum(map(len, held)) > 200_000):
                table = pa.Table.from_batches(held).sort_by("word")
                held.clear()
                blocks, bits = table.column("blocks").to_numpy(), table.column("bits").to_numpy()
                out = []
                for group in np.unique(blocks):
                    for bit in range(64):
                        if len(at := np.flatnonzero((blocks == group) & (bits >> bit & 1 == 1))):
                            sink = pa.BufferOutputStream()
                            part = table.select(["word", "ids"]).take(at).combine_chunks()
                            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)) as stream:
                                stream.write_table(part)
                            out.append((int(group) * 64 + bit, sink.getvalue().to_pybytes()))
                yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.int32()), pa.array([x[1] for x in out], pa.binary())], ["block", "words"])

    known = encode_words(words, pieces, byte_ids).mapInArrow(bundled, "block int, words binary")

    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        press = zstandard.ZstdCompressor()
        return pa.array([None if t.as_py() is None else press.compress(t.as_py()) for t in column], pa.binary())

    def assembled(rows: pa.Table, bundles: pa.Table) -> pa.Table:
        lists = [pa.ipc.open_stream(b).read_all() for b in bundles.column("words").to_pylist()]
        words = pa.concat_tables([pa.table({"word": pa.array([], pa.string()), "ids": pa.array([], pa.list_(pa.int32()))}), *(
            t.cast(pa.schema([("word", pa.string()), ("ids", pa.list_(pa.int32()))])) for t in lists)]).combine_chunks()
        ids, known = words.column("ids").combine_chunks(), words.column("word").combine_chunks().cast(pa.large_string())
        starts, flat, unpack = ids.offsets.to_numpy(), ids.values.to_numpy(), zstandard.ZstdDecompressor()
        found, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for portion in in_portions(rows.column("packed").combine_chunks(), 1 << 18):
            own = pa.array([None if t is None else unpack.decompress(t).decode() for t in portion.to_pylist()], pa.large_string())
            parts, ends = seams.words(_spaced(own))
            number, distinct = numbered(parts)
            place = pc.index_in(distinct, value_set=known)
            long = [best_split(w, table, byte_ids) for w in distinct.filter(place.is_null()).to_pylist()]
            # Ids of very long words follow those of the others.
            at = place.fill_null(-1).to_numpy().astype(np.int64)
            at[at < 0] = len(starts) - 1 + np.arange(len(long))
            bounds = np.concatenate([starts, len(flat) + np.cumsum([*map(len, long)], dtype=np.int64)])
            all_ids = np.concatenate([flat, *(np.array(w, np.int32) for w in long)]) if long else flat
            at = at[number]
            sizes = bounds[at + 1] - bounds[at]
            sums = np.concatenate([[0], np.cumsum(sizes)])
            found.append(all_ids[np.repeat(bounds[at] - sums[:-1], sizes) + np.arange(sums[-1])])
            counts.append(np.diff(sums[ends]))
        ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        missing = pc.is_null(rows.column("packed")).combine_chunks()
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)), mask=missing)
        give_back_memory()
        return pa.table({"id": rows.column("id"), "token_ids": lists})

    rows = texts.select("block", "id", packed(F.col("text").cast("binary")).alias("packed"))
    kind = dict(texts.dtypes)["id"]
    return rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        assembled, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode(token_ids: Column, model_file: str) -> Column:
    """The text that ``token_ids`` stand for."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    spelled = pa.array([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))], pa.large_binary())

    @F.arrow_udf("string")
    def joined(column: pa.Array) -> pa.Array:
        out = []
        for low in range(0, len(column), 200):
            ids = column.slice(low, 200)
            offsets = ids.offsets.to_numpy().astype(np.int64)
            parts = spelled.take(ids.values.slice(offsets[0], offsets[-1] - offsets[0]))
            texts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets - offsets[0]), parts), pa.scalar(b"", pa.large_binary()))
            out.append(pa.array([t[1:].decode("utf-8", "replace") if own else None for t, own in zip(texts.to_pylist(), ids.is_valid().to_pylist(), strict=True)], pa.string()))
        give_back_memory()
        return pa.chunked_array(out, pa.string()).combine_chunks()

    return joined(token_ids)


def model_path() -> str:
    """``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every row of ``documents``, and the text's length in characters after decoding."""
    encoded = encode(read_documents(spark, folder), model_path())
    return encoded.withColumn("decoded_chars", F.length(decode(F.col("token_ids"), model_path())).cast("bigint"))
