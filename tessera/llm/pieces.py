"""Encoding texts as SentencePiece ids, and decoding them without loss.

The ids are those of the best path: the pieces that spell the text with the
highest sum of scores. Long texts are cut into chunks anywhere. For every way
in which a piece can reach over a chunk's start and over its end, a matrix
holds the best score between; matrices combine by the max-plus product, which
is associative. Once the pieces at the cuts are known, each chunk finds its own
path, so one giant text is the work of many tasks.

A vocabulary of merges has ranks instead of scores; by the Zipf-Mandelbrot law,
a piece of rank r then scores -log(r + 1000), which favours few pieces. Characters outside the vocabulary are spelt as
bytes, and so is U+2581, which the format otherwise takes for a space.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import slices

SPACE, OWN_SPACE = "▁", "\udc81"  # the second, never part of a text, stands for a text's own U+2581
LETTER = "[A-Za-z\u00c0-\u024f]"
#: Code points in a chunk, matrices that one task combines, and cells whose paths a Python worker remembers.
CHUNK, TOGETHER, REMEMBERED = 16384, 64, 150_000


def load_vocabulary(path: str) -> dict:
    """Pieces with ids and scores, and the ids of single bytes, from a ``.model`` file."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    normal = [(i, p.piece, p.score) for i, p in enumerate(model.pieces) if p.type in (p.NORMAL, p.USER_DEFINED)]
    if model.trainer_spec.model_type == model.trainer_spec.BPE:
        ranked = sorted(normal, key=lambda x: (-x[2], x[0]))
        normal = [(i, piece, -math.log(rank + 1000)) for rank, (i, piece, _) in enumerate(ranked)]
    of_bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == p.BYTE}
    if len(of_bytes) != 256:
        raise ValueError("the vocabulary cannot spell every byte")
    return {"pieces": {piece: (i, score) for i, piece, score in normal}, "bytes": [of_bytes[b] for b in range(256)]}


class Reader(dict):
    """From the next character to the reader after it and the pieces that end there, found when first needed."""

    def __init__(self, paths: Paths, text: str):
        super().__init__()
        self.paths, self.text = paths, text

    def __missing__(self, character: str) -> tuple[Reader, list[tuple[int, float, bytes]]]:
        text = self.text + character
        if self.text and text not in self.paths.table:
            self[character] = self.paths.reader(self.text[1:])[character]
        else:
            self[character] = self.paths.reader(text), self.paths.ending(text)
        return self[character]


class Paths(dict):
    """Best paths; as a mapping, from a cell to its ids as 32-bit numbers. A cell is a stretch of text that no piece crosses."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        pieces, self.bytes = vocabulary["pieces"], vocabulary["bytes"]
        self.reach = max(map(len, pieces))
        # Pieces and all their beginnings, which have no score of their own.
        self.table = {p[:n]: (-1, -math.inf) for p in pieces for n in range(1, len(p) + 1)} | pieces
        self.readers: dict[str, Reader] = {}
        self.unknown = min(score for _, score in pieces.values()) - 10
        self.crossing = any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.run = re.compile(f"[^{SPACE}]{SPACE}")
        # Line ends that no piece has stand alone; signs that no piece has after a Latin letter begin a cell there.
        alone = "".join(c for c in "\n\r\t" if not any(c in p for p in pieces))
        after = {b for p in pieces for a, b in zip(p, p[1:]) if re.match(LETTER, a)}
        sign = re.escape("".join(c for c in string.punctuation if c not in after)) or "\0"
        plain = f"[^{SPACE}{sign}{alone}]*"
        cells = f"[{alone or chr(0)}]|(?:{SPACE}+|[{sign}])?{plain}(?:(?<!{LETTER})[{sign}]{plain})*"
        self.cells = re.compile("(?s:.+)" if self.crossing else cells)

    def learn(self, cells: set[str]) -> None:
        """Find the paths of new cells; in sorted order, each takes over what it shares with the one before."""
        if len(self) > REMEMBERED:  # what these texts need again is common, the rest can go
            common = {cell: self[cell] for cell in cells if cell in self}
            self.clear()
            self.update(common)
        cells = {cell for cell in cells if cell not in self}
        before, best, paths, readers = "", [0.0], [b""], [self.reader("")]
        for cell in sorted(cells):
            same = 0
            for a, b in zip(before, cell):
                if a != b:
                    break
                same += 1
            del best[same + 1 :], paths[same + 1 :], readers[same + 1 :]
            reader = readers[same]
            for end, character in enumerate(cell[same:], same + 1):
                reader, pieces = reader[character]
                top = -math.inf
                for size, score, ids in pieces:
                    if best[end - size] + score >= top:
                        top, begin, last = best[end - size] + score, end - size, ids
                best.append(top)
                paths.append(paths[begin] + last)
                readers.append(reader)
            self[cell] = paths[-1]
            before = cell

    def reader(self, text: str) -> Reader:
        """Where one stands after ``text``: only its longest end that begins a piece matters."""
        while text and text not in self.table:
            text = text[1:]
        if text not in self.readers:
            self.readers[text] = Reader(self, text)
        return self.readers[text]

    def ending(self, text: str) -> list[tuple[int, float, bytes]]:
        """Size, score and ids of the pieces at the end of ``text``, short ones first; its last character can always stand alone."""
        ends = [(n, *self.table.get(text[-n:], (-1, 0.0))) for n in range(1, len(text) + 1)]
        found = [(n, score, coded([i])) for n, i, score in ends if i >= 0]
        return found if ends[0][1] >= 0 else [(1, self.unknown, self.spelt(text[-1])), *found]

    def spelt(self, character: str) -> bytes:
        """A character outside the vocabulary as the ids of its bytes."""
        return coded([self.bytes[b] for b in character.replace(OWN_SPACE, SPACE).encode()])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts."""
        cells = [self.cells.findall(SPACE + marked(t)) if t else [] for t in texts]
        self.learn(set().union(*cells))
        return [np.frombuffer(b"".join(map(self.__getitem__, found)), np.int32) for found in cells]

    def forward(self, text: str, start: int, stop: int) -> tuple[list[float], list[tuple[int, int]]]:
        """Best score from ``start`` to each position, and where its last piece began, with its id; pieces begin before ``stop``."""
        size, none, table, reach = len(text), -math.inf, self.table, self.reach
        best, last = [none] * (size + 1), [(0, -1)] * (size + 1)
        best[start] = 0.0
        for i in range(start, stop):
            here = best[i]
            if here == none:
                continue
            for j in range(i + 1, min(i + reach, size) + 1):
                found = table.get(text[i:j])
                if found is None:
                    break
                if here + found[1] > best[j]:
                    best[j], last[j] = here + found[1], (i, found[0])
            if table.get(text[i], (-1,))[0] < 0 and here + self.unknown > best[i + 1]:
                best[i + 1], last[i + 1] = here + self.unknown, (i, -1)
        return best, last

    def ids(self, text: str, start: int, stop: int, end: int) -> list[int]:
        """Ids of the best path from ``start`` to ``end`` whose pieces begin before ``stop``."""
        return self.spell(text, start, end, self.forward(text[:end], start, min(stop, end))[1])

    def spell(self, text: str, start: int, end: int, last: list[tuple[int, int]]) -> list[int]:
        out = []
        while end > start:
            begin, piece = last[end]
            if piece >= 0:
                out.append(piece)
            else:
                out.extend(self.bytes[b] for b in reversed(text[begin:end].replace(OWN_SPACE, SPACE).encode()))
            end = begin
        return out[::-1]

    def cuts(self, text: str, stop: int) -> tuple[int, int] | None:
        """The first and last place between ``reach`` and ``stop`` at which every path has to begin a piece."""
        if self.crossing or not (first := self.run.search(text, self.reach - 1, stop)):
            return None
        last = text.rfind(SPACE, 0, stop)
        while text[last - 1] == SPACE:
            last -= 1
        return first.start() + 1, last

    def transfer(self, text: str, stop: int) -> np.ndarray:
        """Best score from each overhang at the start to each overhang past ``stop``, up to a common constant."""
        out = np.full((self.reach, self.reach), -np.inf)
        cut = self.cuts(text, stop)
        after = self.forward(text, cut[1], stop)[0] if cut else None
        for i in range(min(self.reach, stop + 1)):
            best = self.forward(text[: cut[0]], i, cut[0])[0][cut[0]] + np.array(after[stop:]) if cut else np.array(self.forward(text, i, stop)[0][stop:])
            out[i, : len(best)] = best[: self.reach]
        return out

    def chunks(self, parts: list[tuple[str, int, int, int]]) -> list[np.ndarray]:
        """Ids of chunks (text, stop, start, over), each entered at ``start`` and left ``over`` code points past ``stop``."""
        cuts = [self.cuts(text, stop) for text, stop, *_ in parts]
        cells = [self.cells.findall(text[cut[0] : cut[1]]) if cut else [] for (text, *_), cut in zip(parts, cuts)]
        self.learn(set().union(*cells))
        out = []
        for (text, stop, start, over), cut, between in zip(parts, cuts, cells):
            first, last = cut or (stop, stop)
            ends = [self.ids(text, start, first, first if cut else stop + over), self.ids(text[last:], 0, stop - last, stop + over - last) if cut else []]
            out.append(np.frombuffer(b"".join((coded(ends[0]), *map(self.__getitem__, between), coded(ends[1]))), np.int32))
        return out


def coded(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


def lists(arrays: list[np.ndarray], missing: list[bool] | None = None) -> pa.ListArray:
    """Arrow lists of ids, null where ``missing``."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays)), mask=None if missing is None else pa.array(missing))


def remembered(vocabulary: dict) -> Paths:
    """The paths kept with a worker's copy of the vocabulary, so that its next tasks know them too."""
    if "paths" not in vocabulary:
        vocabulary["paths"] = Paths(vocabulary)
    return vocabulary["paths"]


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product of two matrices."""
    return (a[:, :, None] + b[None]).max(axis=1)


def product(matrices: list[np.ndarray]) -> np.ndarray:
    """The matrix of neighbouring chunks together, up to a common constant."""
    out = matrices[0]
    for m in matrices[1:]:
        out = combine(out, m)
        out = out - out.max()
    return out


def overhangs(matrices: list[np.ndarray], enter: int = 0, leave: int = 0) -> list[int]:
    """How far the best path from ``enter`` to ``leave`` reaches over the start of each chunk, and over the end of the last."""
    score = np.where(np.arange(len(matrices[0])) == enter, 0.0, -np.inf)[None]
    scores = [score]
    for m in matrices:
        score = combine(score, m)
        scores.append(score := score - score.max())
    out = [leave]
    for score, m in zip(scores[-2::-1], matrices[::-1]):
        out.append(int(np.argmax(score[0] + m[:, out[-1]])))
    return out[::-1]


def marked(text: str) -> str:
    return text.replace(SPACE, OWN_SPACE).replace(" ", SPACE)


def boundary_states(matrices: DataFrame, reach: int, last: int, together: int) -> DataFrame:
    """(row, n, enter, leave): where the best path of each text enters and leaves its chunks 0 to at most ``last``.

    Groups of ``together`` neighbouring matrices (row, n, matrix) become one,
    level by level, until one group holds a text. The states at its ends are
    known, and each level hands down those between its members, so no task has
    more than ``together`` matrices of a text at once.
    """

    def squares(parts: pd.DataFrame) -> list[np.ndarray]:
        return [m.reshape(reach, reach) for m in parts["matrix"]]

    def up(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("n")
        return pd.DataFrame({"row": parts["row"][:1], "n": parts["part"][:1], "matrix": [product(squares(parts)).ravel()]})

    def down(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("n")
        over = overhangs(squares(parts), parts["first"].iloc[0], parts["final"].iloc[0])
        return pd.DataFrame({"row": parts["row"], "n": parts["n"], "enter": over[:-1], "leave": over[1:]})

    part = F.floor(F.col("n") / together).cast("int")
    levels = [matrices]
    while last >= together:
        levels[-1] = levels[-1].checkpoint()
        levels.append(levels[-1].withColumn("part", part).groupBy("row", "part").applyInPandas(up, "row long, n int, matrix array<double>"))
        last //= together
    states = None
    for level in reversed(levels):
        level = level.withColumn("part", part)
        if states is None:
            level = level.withColumns({"first": F.lit(0), "final": F.lit(0)})
        else:
            level = level.join(states.toDF("row", "part", "first", "final"), ["row", "part"])
        states = level.groupBy("row", "part").applyInPandas(down, "row long, n int, enter int, leave int")
    return states


def encode(
    docs: DataFrame, vocabulary: dict, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK, together: int = TOGETHER, decoded: bool = False
) -> DataFrame:
    """(id, ids) of every row: null for a null text, none for an empty one. Repeated rows stay.

    With ``decoded`` a third column, text, has what the ids spell, as ``decode``
    adds it. A task then needs one Python process for both, not two at once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a tokenizer's vocabulary, whatever the corpus
    kind = dict(docs.dtypes)[id_col]
    reach = max(map(len, vocabulary["pieces"]))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    length = F.coalesce(F.char_length("text"), F.lit(0))

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = remembered(shared.value)
        table = spellings(shared.value) if decoded else None
        for b in slices(batches, "text"):
            texts = b.column("text").to_pylist()
            ids = lists(paths.encode(texts), [t is None for t in texts])
            found = {"id": b.column("id"), "ids": ids} | ({"text": spelt(ids, table)} if decoded else {})
            yield pa.RecordBatch.from_pydict(found)

    short = rows.where(length <= chunk).mapInArrow(whole, f"id {kind}, ids array<int>" + ", text string" * decoded)

    # Chunks are stored once, so their row numbers hold for all that follows.
    numbered = rows.where(length > chunk).withColumn("row", F.monotonically_increasing_id()).withColumn("last", F.floor((length - 1) / chunk).cast("int"))
    piece = numbered.withColumn("n", F.explode(F.sequence(F.lit(0), "last")))
    chunks = piece.select("id", "row", "n", "last", F.substring("text", F.col("n") * chunk + 1, F.lit(chunk + reach - 1)).alias("text")).repartition("row", "n").checkpoint()

    def prepared(b: pa.RecordBatch) -> Iterator[tuple[str, int]]:
        """Each chunk with what pieces may take from the next, and where it ends; a text begins with a space."""
        for n, text in zip(b.column("n").to_pylist(), b.column("text").to_pylist()):
            text = SPACE * (n == 0) + marked(text)
            yield text, min(len(text), chunk + (n == 0))

    def transfer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = remembered(shared.value)
        for b in slices(batches, "text"):
            matrices = pa.array([paths.transfer(*x).ravel() for x in prepared(b)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b.column("row"), b.column("n"), matrices], ["row", "n", "matrix"])

    def path(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = remembered(shared.value)
        for b in slices(batches, "text"):
            found = paths.chunks([(*x, enter, leave) for x, enter, leave in zip(prepared(b), b.column("enter").to_pylist(), b.column("leave").to_pylist())])
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("row"), b.column("n"), lists(found)], ["id", "row", "n", "ids"])

    matrices = chunks.select("row", "n", "text").mapInArrow(transfer, "row long, n int, matrix array<double>")
    states = boundary_states(matrices, reach, chunks.agg(F.max("last")).first()[0] or 0, together)
    parts = chunks.join(states, ["row", "n"]).mapInArrow(path, f"id {kind}, row long, n int, ids array<int>")
    joined = parts.groupBy("row").agg(F.first("id").alias("id"), F.array_sort(F.collect_list(F.struct("n", "ids"))).alias("parts"))
    long = joined.select("id", F.flatten(F.col("parts")["ids"]).alias("ids"))
    return short.union(decode(long, vocabulary) if decoded else long).withColumnRenamed("id", id_col)


def spellings(vocabulary: dict) -> pa.LargeBinaryArray:
    """The bytes that each id stands for."""
    spelt = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in vocabulary["pieces"].items()}
    spelt |= {i: bytes([b]) for b, i in enumerate(vocabulary["bytes"])}
    return pa.array([spelt.get(i) for i in range(max(spelt) + 1)], pa.large_binary())


def spelt(ids: pa.ListArray, table: pa.LargeBinaryArray) -> pa.StringArray:
    """The text of each list of ids, without the space before it; null for null."""
    ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
    # The bytes of the pieces lie one after another, so a text is what lies between its first and last piece.
    pieces = table.take(ids.flatten())
    at = np.frombuffer(pieces.buffers()[1], np.int64)[: len(pieces) + 1][ends]
    spaced = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(at), pieces.buffers()[2]])
    return pc.if_else(ids.is_valid(), pc.utf8_slice_codeunits(spaced.cast(pa.large_string()), 1), None).cast(pa.string())


def decode(encoded: DataFrame, vocabulary: dict, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text that the ids of each row spell; null for null ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    others = [c for c in encoded.columns if c != text_col]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = spellings(shared.value)
        for b in slices(batches, ids_col):
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in others), spelt(b.column(ids_col), table)], [*others, text_col])

    return encoded.select(*others).mapInArrow(run, encoded.select(*others).schema.add(text_col, "string"))
