"""Best-fit packing of tokenised documents into training sequences.

Documents are tokenised in one pass over the corpus; packing then needs only
lengths.  These are dealt at random into groups of bounded size that tasks
pack on their own: each group wastes less than one sequence more than a single
packing of everything would, and no task grows with the corpus.

A group starts from best-fit decreasing.  If that takes more sequences than
the total length needs, a bin completion search tries to beat it: it fills one
sequence at a time around the longest piece left.  Once the waste rules out a
better packing, it goes back and tries the other fillings of earlier sequences.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cagestat.session import stored

#: Bytes of text parts with their ids that a task remembers, and that a Python worker
#: keeps of them, by tokenizer, so that common words are encoded once for many tasks.
IN_TASK, KEPT = 192_000_000, 64_000_000
_KNOWN: dict[int, dict[str, bytes]] = {}


def token_pieces(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text",
                 size: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise whole documents and cut those longer than a sequence.

    ``tokenizer_json`` is the content of a tokenizers file whose ids don't
    depend on anything across white space.  A document's ids end with
    ``end_id``; a null text is only that id.  One row per piece: the id
    column, ``piece`` from 0, ``start`` (ids before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit).
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(partial(_tokenize, sent=sent, size=size, end_id=end_id),
                             "id long, piece int, start long, length long, ids binary").withColumnRenamed("id", id_column)


def pack(pieces: DataFrame, size: int = 4096, group_pieces: int = 50_000, seed: int = 0,
         steps: int = 500, turns: int = 2000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as it can.

    ``pieces`` needs a ``length`` from 1 to ``size``; its other columns should
    be narrow (join token ids back afterwards).  Existing columns named like
    the new ones are replaced.  Pieces of a sequence follow each other without
    gaps from offset 0.  Where best fit is not at the lower bound, a search
    tries at most ``steps`` fillings of a sequence and goes back to earlier
    sequences ``turns`` times; more of both may save a sequence.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    groups = -(-pieces.count() // group_pieces) or 1
    names = pieces.columns
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*names, F.lit(seed)), F.lit(groups)))
    schema = StructType([*dealt.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def packed(table: pa.Table) -> pa.Table:
        return _pack_group(table, size, steps, turns)

    return dealt.groupBy("_group").applyInArrow(packed, schema).drop("_group")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from pieces with ``ids``: sequence_id, length, ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length",
        F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def _tokenize(batches: Iterator[pa.RecordBatch], sent: Broadcast, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(sent.value)
    known = _KNOWN.setdefault(hash(sent.value), {"": b""})
    end, width = np.uint32(end_id).tobytes(), 4 * size
    held = KEPT
    try:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                parts = (text.as_py() or "").replace("\n", " ").split(" ")
                new = set(parts).difference(known)
                if new:
                    held += sum(map(_size, new))
                    if held > IN_TASK:
                        _forget(known)
                        new = set(parts).difference(known)
                        held = KEPT + sum(map(_size, new))
                    _learn(new, known, tokenizer)
                ids = b"".join(map(known.__getitem__, parts)) + end
                rows += [(doc, k, k * size, len(ids[at:at + width]) // 4, ids[at:at + width])
                         for k, at in enumerate(range(0, len(ids), width))]
                if len(rows) >= 2000:
                    yield _pieces(rows)
                    rows = []
            yield _pieces(rows)
    finally:
        _forget(known)


def _size(part: str) -> int:
    """About the bytes that a text part and its ids take in memory."""
    return 200 + 3 * len(part)


def _forget(known: dict[str, bytes]) -> None:
    """Keep the parts met first, as common words are, up to ``KEPT`` bytes."""
    kept, held = {}, 0
    for part, ids in known.items():
        held += _size(part)
        if held > KEPT:
            break
        kept[part] = ids
    known.clear()
    known.update(kept)


def _learn(parts: set[str], known: dict[str, bytes], tokenizer) -> None:
    """Add the ids of text parts without white space.

    A Latin word is encoded in lower case and apart from a full stop or comma
    behind it, as the tokenizer does itself; so its spellings share one entry,
    and many words are encoded in one call.
    """
    spelt = {part: (word.lower(), part[len(word):]) for part in parts
             if (word := part[:-1] if part[-1] in ".," else part).isalpha() and max(word) < "\u0130"}
    words = list({word for word, _ in spelt.values()}.difference(known))
    others = [*parts.difference(spelt), *{".", ","}.difference(known, parts)]
    if words:
        found = tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = 4 * np.append(np.flatnonzero(np.diff(found.word_ids)) + 1, len(found.ids))
        start = 0
        for word, stop in zip(words, ends.tolist(), strict=True):
            known[word] = ids[start:stop]
            start = stop
    for part, found in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False)):
        known[part] = np.array(found.ids, "<u4").tobytes()
    for part, (word, tail) in spelt.items():
        known[part] = known[word] + known[tail]


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())], list(kinds))


def _pack_group(table: pa.Table, size: int, steps: int, turns: int) -> pa.Table:
    lengths = table["length"].to_numpy()
    order = np.argsort(-lengths, kind="stable")
    bins = _best_fit(lengths[order].tolist(), size)
    while len(bins) > -(-int(lengths.sum()) // size):
        better = _complete(lengths[order].tolist(), size, len(bins), steps, turns)
        if not better:
            break
        bins = better
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for number, members in enumerate(bins):
        rows = order[members]
        sequence[rows] = number
        offset[rows] = np.cumsum(lengths[rows]) - lengths[rows]
    sequence += int(table["_group"][0].as_py()) << 32
    return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def _best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Each piece, longest first, into the fullest sequence that still has room for it."""
    bins: list[list[int]] = []
    room: dict[int, list[int]] = {}
    rooms = 0                           # bit r is set while a sequence has room r
    for piece, length in enumerate(lengths):
        above = rooms >> length
        left = length + (above & -above).bit_length() - 1 if above else size
        if above:
            at = room[left].pop()
            if not room[left]:
                rooms ^= 1 << left
            bins[at].append(piece)
        else:
            at = len(bins)
            bins.append([piece])
        left -= length
        if left:
            room.setdefault(left, []).append(at)
            rooms |= 1 << left
    return bins


def _complete(lengths: list[int], size: int, best: int, steps: int = 500, turns: int = 2000) -> list[list[int]] | None:
    """A packing into fewer than ``best`` sequences, or None if the search finds none.

    Each sequence first gets its fullest filling.  Where the waste gets too
    high, the last sequence with another undominated filling takes that one,
    up to ``turns`` times; ``steps`` bounds the search for fillings.
    """
    spare = (best - 1) * size - sum(lengths)      # what may be wasted to beat the best packing
    if spare < 0:
        return None
    left = Counter(lengths)
    kinds = sorted(left)                          # lengths left, ascending
    path: list[tuple[list[int], list[list[int]] | None]] = []     # fillings, and the others not tried yet
    while kinds:
        filling, others = [kinds[-1], *_fill(kinds, left, size - kinds[-1], steps)], None
        while not filling or size - sum(filling) > spare:
            if not path or not turns:
                return None
            turns -= 1
            tried, others = path.pop()
            spare += size - sum(tried)
            for length in tried:
                if not left[length]:
                    insort(kinds, length)
                left[length] += 1
            if others is None:
                others = [f for f in _fillings(kinds, left, size, spare, steps) if f != tried]
                others.sort(key=sum)
            filling = others.pop() if others else []
        spare -= size - sum(filling)
        path.append((filling, others))
        for length in filling:
            left[length] -= 1
            if not left[length]:
                kinds.pop(bisect_left(kinds, length))
    stock: dict[int, list[int]] = {}
    for piece, length in enumerate(lengths):
        stock.setdefault(length, []).append(piece)
    return [[stock[length].pop() for length in filling] for filling, _ in path]


def _fillings(kinds: list[int], left: Counter[int], size: int, spare: int, steps: int) -> list[list[int]]:
    """Fillings around the longest piece that waste at most ``spare``.

    Leaves out those where a longer piece fits in place of one or of nothing:
    what such a filling leaves over is never easier to pack.
    """
    out, chosen, used = [], [kinds[-1]], Counter(kinds[-1:])

    def search(room: int, upto: int) -> None:
        nonlocal steps
        if room <= spare and not any(
                used[longer] < left[longer] for length in {0, *chosen[1:]}
                for longer in kinds[bisect_right(kinds, length):bisect_right(kinds, length + room)]):
            out.append(list(chosen))
        at = bisect_right(kinds, room, 0, upto) - 1
        while at >= 0 and steps > 0:
            length = kinds[at]
            if used[length] < left[length]:
                steps -= 1
                used[length] += 1
                chosen.append(length)
                search(room - length, at + 1)
                chosen.pop()
                used[length] -= 1
            at -= 1

    search(size - kinds[-1], len(kinds))
    return out


def _fill(kinds: list[int], left: Counter[int], room: int, steps: int) -> list[int]:
    """The fullest filling of ``room`` besides one piece of the longest kind.

    Tries fillings in order of their longest pieces, the first being the
    best fit, and cuts a branch if its shortest waste can't beat the best one.
    Pieces are taken in descending order, so none is tried in two orders, and
    a shorter piece only where the longer one's branch left waste.
    """
    used = {kinds[-1]: 1}
    best, waste, chosen = [], room, []

    def search(room: int, upto: int) -> None:
        nonlocal best, waste, steps
        if room < waste:
            best, waste = list(chosen), room
        at = bisect_left(kinds, room + 1, 0, upto) - 1
        while at >= 0 and waste and steps > 0:
            length = kinds[at]
            if used.get(length, 0) < left[length]:
                steps -= 1
                used[length] = used.get(length, 0) + 1
                chosen.append(length)
                search(room - length, at + 1)
                chosen.pop()
                used[length] -= 1
            at -= 1

    search(room, len(kinds))
    return best


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizers file from ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the ``documents`` table into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    pieces = token_pieces(docs, read_tokenizer())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
