"""Pack token sequences so that neighbours in a sequence are alike.

A document's tokens are hashed into a few signed sums, which give it a point in a small cube. The
point's place on a Hilbert curve is its sort key: a range sort by it brings similar documents
together, and each range is then cut along the curve into full sequences. Ranges hold about equally
many tokens.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcover.llm.texts import filled, random_table, steps
from gridcover.llm.token_counts import byte_of_symbol
from gridcover.session import cut_lineage

SEQUENCE_TOKENS = 4096
#: The id that ends every document.
END_ID = 2
#: The cube's dimensions, and bits of each.
DIMENSIONS, BITS = 4, 12
#: The curve is weighed in cells of so many leading bits, each in so many stripes of documents.
CELL_BITS, STRIPES = 12, 16
#: Tokens in a range of the curve.
RANGE_TOKENS = 1 << 23
#: Words of printable ASCII and Latin letters, whose parts depend on nothing but lower case.
PLAIN_WORD = r"^[!-~\x{C0}-\x{12F}\x{131}-\x{24F}]{0,200}$"
#: How the vocabulary divides a word, and the character that ends each part here.
WORD_PARTS = r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)"
PART_END = "\x01"
#: Bytes of text that are encoded at once; words that repeat within them are looked up once.
STEP_BYTES = 1 << 22


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each row of ``points`` (whole numbers below ``2**bits``) on the Hilbert curve.

    Neighbouring places are neighbouring points: the coordinates are turned into the curve's frame
    one bit plane at a time, and the bits interleaved.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for plane in (1 << b for b in range(bits - 1, 0, -1)):
        low = plane - 1
        for i in range(n):
            flip = (x[i] & plane) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for plane in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & plane, plane - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


class WordEncoder:
    """Token ids of texts, encoding each distinct word of a step once.

    The vocabulary ignores case and drops white space, and never merges across a space or from a
    letter into a mark. So the ids of a text are those of its parts between spaces, and marks that end
    a word may stand apart.

    Plain words are encoded together by ``tiktoken``: a control character ends each of their parts,
    as in the vocabulary's tokens that end a word. All others go to ``tokenizers``.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        self._vocabulary, self._whole = vocabulary, None
        spec, to_byte, ranks = json.loads(vocabulary), byte_of_symbol(), {}
        special = {x["content"] for x in spec["added_tokens"]}
        ending = spec["model"]["end_of_word_suffix"]
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                end = PART_END.encode() if token.endswith(ending) else b""
                ranks[bytes(to_byte[c] for c in token.removesuffix(ending)) + end] = i
        self._border = ranks[b"\n"]
        self._plain = tiktoken.Encoding("words", pat_str=f"[^{PART_END}\n]+{PART_END}|\n", mergeable_ranks=ranks,
                                        special_tokens={})

    @staticmethod
    def _parted(texts: pa.Array) -> pa.Array:
        """The texts with fewer kinds of parts, but the same ids."""
        # In lower case, ordinary text could turn into a special token, or join with a combining mark,
        # which a dotted capital I leaves behind.
        if pa.compute.any(pa.compute.match_substring_regex(texts, r"<\||\p{M}|\x{130}")).as_py():
            return texts
        spaced = pa.compute.replace_substring(pa.compute.ascii_lower(texts), "\n", " ")
        return pa.compute.replace_substring_regex(spaced, r"([\p{L}\p{N}])([.,;:!?]+) ", r"\1 \2 ")

    def _coded(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A table of ids, and where in it each word's ids begin and end."""
        plain = pa.compute.and_(
            pa.compute.match_substring_regex(words, PLAIN_WORD),
            pa.compute.invert(pa.compute.match_substring(words, "<|")))
        parts = pa.compute.replace_substring_regex(
            pa.compute.utf8_lower(words.filter(plain)), WORD_PARTS, rf"\1{PART_END}").to_pylist()
        table = self._plain.encode_to_numpy("".join(f"{p}\n" for p in parts)).astype("<u4")
        borders = np.flatnonzero(table == self._border)
        others = words.filter(pa.compute.invert(plain)).to_pylist()
        if others and self._whole is None:
            from tokenizers import Tokenizer

            self._whole = Tokenizer.from_str(self._vocabulary)
        found = [x.ids for x in self._whole.encode_batch_fast(others, add_special_tokens=False)] if others else []
        is_plain = plain.to_numpy(zero_copy_only=False)
        start, end = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        start[is_plain], end[is_plain] = np.concatenate([[0], borders + 1])[:-1], borders
        ends = len(table) + np.cumsum([len(x) for x in found], dtype=np.int64)
        start[~is_plain], end[~is_plain] = np.concatenate([[len(table)], ends])[:-1], ends
        return np.concatenate([table, np.fromiter(chain.from_iterable(found), "<u4")]), start, end

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, each text's followed by ``END_ID``, and their numbers."""
        split = pa.compute.split_pattern(self._parted(texts), " ")
        words = split.flatten().dictionary_encode()
        table, start, end = self._coded(words.dictionary)
        which = words.indices.to_numpy()
        # Copy each part's stretch of the table to its place.
        length = (end - start).astype(np.int32)[which]
        ends = np.concatenate([[0], np.cumsum(length)])
        shift = (start[which] - ends[:-1]).astype(np.int32)
        ids = table[np.repeat(shift, length) + np.arange(ends[-1], dtype=np.int32)]
        borders = ends[split.offsets.to_numpy()]
        return np.insert(ids, borders[1:], END_ID).astype("<u4"), np.diff(borders) + 1


def _placed(vocabulary: str, width: int):
    """Encode documents in ``width`` bytes a token and place them on the curve."""
    signs = np.stack([(random_table(1 << 16, 11) >> np.uint64(8 * d) & np.uint64(1)).astype(np.float32) * 2 - 1
                      for d in range(DIMENSIONS)], axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        for batch in steps(batches, limit=STEP_BYTES):
            ids, counts = encoder.ids(batch.column("text"))
            ends = np.cumsum(counts)
            sums = np.add.reduceat(signs[ids & 0xFFFF], ends - counts, axis=0)
            spread = sums / np.sqrt(counts)[:, None]
            cube = ((1 + spread / (4 + np.abs(spread))) / 2 * (1 << BITS)).astype(np.int64)
            packed = pa.py_buffer(ids.astype(f"<u{width}"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(hilbert_key(cube.clip(0, (1 << BITS) - 1))), pa.array(counts),
                 pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [
                     None, pa.py_buffer(np.concatenate([[0], width * ends])), packed]).cast(pa.binary())],
                names=["doc_id", "place", "tokens", "ids"])

    return run


def _ranged(placed: DataFrame) -> DataFrame:
    """The rows of ``placed`` in ranges of the curve that hold about ``RANGE_TOKENS`` each, sorted."""
    cell = F.shiftright("place", DIMENSIONS * BITS - CELL_BITS)
    striped = placed.withColumn("cell", cell * STRIPES + F.pmod(F.xxhash64("doc_id"), F.lit(STRIPES)))
    # At most 2**CELL_BITS * STRIPES rows, whatever the size of the corpus.
    sizes = striped.groupBy("cell").agg(F.sum("tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("cell")) - F.col("size")
    ranges = sizes.select("cell", F.floor(before / RANGE_TOKENS).cast("int").alias("range"))
    total = placed.agg(F.sum("tokens")).first()[0] or 0
    return (striped.join(F.broadcast(ranges), "cell").repartitionById(total // RANGE_TOKENS + 1, "range")
            .select("place", "doc_id", "ids").sortWithinPartitions("place", F.xxhash64("doc_id"), "doc_id", "ids"))


def _cut(length: int, width: int):
    """Cut sorted documents of ``width`` bytes a token into sequences of ``length`` tokens, without gaps.

    What a range has left over at its end fills sequences whose lengths are powers of two, which need no padding.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 33
        number, rows, held = 0, [], []

        def lay(pieces, room):
            """Lay ``pieces`` into sequences of ``room()`` tokens each."""
            nonlocal number
            offset, size = 0, room()
            for doc, start, ids, total in pieces:
                at, end = 0, len(ids) // width
                while at < end:
                    take = min(end - at, size - offset)
                    piece = np.frombuffer(ids, f"<u{width}", take, width * at).astype("<u4")
                    rows.append((doc, start + at, take, zlib.crc32(piece), total, part + number, offset))
                    at, offset = at + take, offset + take
                    if offset == size:
                        number, offset, size = number + 1, 0, room()

        def out():
            columns = list(zip(*rows)) or [()] * 7
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[
                "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        waiting = 0
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                total = len(ids) // width
                held.append((doc, 0, ids, total))
                waiting += total
                if waiting < length:
                    continue
                # Fill whole sequences; what is left of the last document waits for the next one.
                keep = waiting % length
                doc, start, ids, total = held.pop()
                rest = len(ids) // width - keep
                lay([*held, (doc, start, ids[:width * rest], total)], lambda: length)
                held, waiting = [(doc, start + rest, ids[width * rest:], total)] if keep else [], keep
            if rows:
                yield out()
        sizes = iter([1 << b for b in range(length.bit_length(), -1, -1) if waiting >> b & 1])
        lay(held, lambda: next(sizes, 0))
        yield out()

    return run


def packed(docs: DataFrame, vocabulary_path: str, length: int = SEQUENCE_TOKENS, text: str = "text") -> DataFrame:
    """Pieces of all documents in sequences of at most ``length`` tokens.

    Returns doc_id, start (the document's tokens before the piece), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers), doc_tokens (with the end id), sequence_id and offset.
    Each id lies in exactly one piece. Sequences shorter than ``length`` have a power of two tokens.

    A null or empty text is its end id alone; repeated rows are packed each on its own; a null id
    stays null; no rows give no rows; other columns are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    rows = docs.select("doc_id", filled(docs, text).alias("text"))
    # Ids are held in as few bytes as the vocabulary needs.
    width = 2 if max(json.loads(vocabulary)["model"]["vocab"].values()) < 1 << 16 else 4
    placed = cut_lineage(rows.mapInArrow(_placed(vocabulary, width), "doc_id long, place long, tokens long, ids binary"), "packing")
    return _ranged(placed).mapInArrow(_cut(length, width), "doc_id long, start long, length long, ids_crc32 long, "
                                                           "doc_tokens long, sequence_id long, offset long")
