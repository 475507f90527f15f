"""SentencePiece encoding and decoding that can split one giant text over many tasks.

An encoding is a path through the text whose steps are vocabulary pieces.  A step
from one piece to the next weighs 0 if the model's merges leave the two apart and
minus infinity if they would not, so exactly one path has weight 0: the encoding the
SentencePiece library gives for a model of type BPE.

That turns encoding into max-plus algebra.  A long text is cut into chunks anywhere.
Each chunk yields a matrix from the piece that covers its left cut to the piece that
covers its right cut; the matrices of a text are combined by an associative product;
and once the pieces at the cuts are known, every chunk is traced back on its own.

Inside a chunk no piece crosses from another letter to a word's opening sign, so the
matrix splits there.  Nor does a piece hold letters that the vocabulary never brings
together, such as a letter and a full stop.  Words are split there too, and each part is
encoded once and remembered.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import tokens
from tickflow.llm.shared import fresh, stored

#: Letters in a chunk.  Longer texts are encoded in several tasks.
CHUNK = 50_000
#: Bytes of text whose words are encoded together.
PART = 1 << 20
#: What a Python process remembers, if one part needs no more: letters of words (and 20 for each word), and pairs of pieces
#: or steps between endings.
REMEMBERED_LETTERS, REMEMBERED_PAIRS = 20_000_000, 400_000
_OPEN = "▁"
_NEVER = float("-inf")

State = tuple[int, int]  #: letters of a piece before and after a cut
Matrix = dict[State, dict[State, float]]


class Ending(dict):
    """The last letters of a text, as far as a piece may begin with them, and the ending that each next letter leads to."""

    __slots__ = ("find", "pieces", "text")

    def __init__(self, text: str, pieces: tuple[tuple[int, str], ...], find: Callable[[str], Ending]):
        self.text = text
        self.pieces = pieces  #: length and name of the pieces that end here, longest first
        self.find = find

    def __missing__(self, letter: str) -> Ending:
        self[letter] = found = self.find(self.text + letter)
        return found


def _pack(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


def _unpack(ids: bytes) -> list[int]:
    return memoryview(ids).cast("i").tolist()


def letter_groups(names: Iterable[str]) -> list[set[str]]:
    """Groups of letters such that every name has letters of one group only, the opening sign aside."""
    groups: list[set[str]] = []
    for name in names:
        letters = set(name) - {_OPEN}
        if not any(letters <= group for group in groups):
            joined = letters.union(*(group for group in groups if group & letters))
            groups = [*(group for group in groups if not group & letters), joined]
    return groups


class Pieces:
    """The vocabulary of a SentencePiece model of type BPE, and paths over it."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        special = lambda i: library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)
        self.names = [library.id_to_piece(i) for i in every]
        self.ids = {self.names[i]: i for i in every if not special(i)}
        self.packed = {name: _pack([i]) for name, i in self.ids.items()}
        self.scores = {name: library.get_score(i) for name, i in self.ids.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.written = [b"" if library.is_control(i) or library.is_unknown(i) else self.names[i].replace(_OPEN, " ").encode("utf-8") for i in every]
        for b, i in enumerate(self.bytes):
            self.written[i] = bytes([b])
        self.longest = max(map(len, self.ids), default=1)
        self.beginnings = {name[:i] for name in self.ids for i in range(1, len(name) + 1)}
        groups = sorted(letter_groups(name for name in self.ids if len(name) > 1), key=len, reverse=True)
        runs = "|".join(f"[{re.escape(''.join(sorted(group)))}]+" for group in groups if group)
        #: Splits a text into parts of words that no piece crosses.
        self.parts = re.compile(f"{_OPEN}*(?:{runs})|{_OPEN}+|[^{_OPEN}]" if runs else f"{_OPEN}+|[^{_OPEN}]").findall
        self._endings: dict[str, Ending] = {}
        self._steps = 0
        self._apart: dict[tuple[str, str], bool] = {}
        self._whole: dict[str, bool] = {}
        self._words: dict[str, bytes] = {}  #: ids of four bytes each
        self._letters = 0

    def merge(self, text: str) -> list[str]:
        """The model's merges on a short text: best score first, leftmost among equals."""
        parts, score = list(text), self.scores.get
        best = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while best and (most := max(best)) != _NEVER:
            at = best.index(most)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del best[at]
            if at:
                best[at - 1] = score(parts[at - 1] + parts[at], _NEVER)
            if at < len(best):
                best[at] = score(parts[at] + parts[at + 1], _NEVER)
        return parts

    def is_step(self, piece: str) -> bool:
        """Whether merges build the piece from its letters; a single letter always counts."""
        if piece not in self._whole:
            self._whole[piece] = len(piece) == 1 or (piece in self.ids and self.merge(piece) == [piece])
        return self._whole[piece]

    def apart(self, left: str, right: str) -> bool:
        """Whether merges build the right piece and leave it apart from the left one."""
        pair = (left, right)
        if pair not in self._apart:
            self._apart[pair] = self.is_step(right) and (not left or self.merge(left + right) == [left, right])
        return self._apart[pair]

    def ending(self, text: str) -> Ending:
        """The longest end of the text that begins a piece; its last letter always counts."""
        while len(text) > 1 and text not in self.beginnings:
            text = text[1:]
        self._steps += 1
        if text not in self._endings:
            names = (sys.intern(text[i:]) for i in range(len(text)))
            self._endings[text] = Ending(text, tuple((len(n), n) for n in names if n in self.ids or len(n) == 1), self.ending)
        return self._endings[text]

    def walk(self, letters: str, path: list[str | None], endings: list[Ending]) -> None:
        """Go on by some letters: add the last piece of the path of weight 0 to each position, None if there is no such path."""
        ending, known = endings[-1], self._apart
        for letter in letters:
            ending = ending[letter]
            for size, piece in ending.pieces:
                before = path[-size]
                if before is not None:
                    fits = known.get((before, piece))
                    if fits if fits is not None else self.apart(before, piece):
                        path.append(piece)
                        break
            else:
                path.append(None)
            endings.append(ending)

    def start(self) -> Ending:
        """The ending of a text without letters."""
        return Ending("", (), self.ending)

    def reach(self, text: str, begin: int, previous: str, end: int) -> dict[int, int]:
        """Start of the last piece of the path of weight 0 from ``begin`` to each position up to ``end``."""
        path: list[str | None] = [previous]
        self.walk(text[begin:end], path, [self.start()])
        return {stop: stop - len(piece) for stop, piece in enumerate(path, begin) if piece is not None}

    def trace(self, text: str, begin: int, previous: str, end: int) -> list[int]:
        """Ids of the pieces from ``begin`` to ``end``."""
        path: list[str | None] = [previous]
        self.walk(text[begin:end], path, [self.start()])
        return _unpack(self._follow(path))

    def _follow(self, path: list[str | None]) -> bytes:
        """Ids of the pieces on the way to the last position, four bytes each."""
        out: list[bytes] = []
        end, packed = len(path) - 1, self.packed
        while end > 0:
            piece = path[end]
            out.append(packed.get(piece) or _pack(self.bytes[b] for b in piece.encode("utf-8")))
            end -= len(piece)
        out.reverse()
        return b"".join(out)

    def remember(self, words: set[str]) -> None:
        """Encode new words in alphabetical order, so that each only walks on from what it shares with the one before."""
        new = words.difference(self._words)
        letters = sum(map(len, new)) + 20 * len(new)
        if self._letters + letters > REMEMBERED_LETTERS:
            self._words.clear()
            new, letters = words, sum(map(len, words)) + 20 * len(words)
            self._letters = 0
        self._letters += letters
        if len(self._apart) > REMEMBERED_PAIRS:
            self._apart.clear()
        if self._steps > REMEMBERED_PAIRS:
            self._endings, self._steps = {}, 0
        before, path, endings = "", [""], [self.start()]
        for text in sorted(new):
            shared = 0
            for a, b in zip(before, text):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :], endings[shared + 1 :]
            self.walk(text[shared:], path, endings)
            self._words[text] = self._follow(path)
            before = text

    def forget(self) -> None:
        """Give the memory of words back; what was learned about pieces stays."""
        self._words, self._letters = {}, 0

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that start and end at word borders."""
        split = [self.parts(text) for text in texts]
        self.remember(set(chain.from_iterable(split)))
        return [_unpack(b"".join(map(self._words.__getitem__, words))) for words in split]

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; control signs are left out."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")

    def states(self, text: str, cut: int) -> list[State]:
        """Every piece that may hold the last letter before a cut."""
        if cut == 0:
            return [(0, 0)]
        spans = [(b, a) for b in range(1, min(cut, self.longest) + 1) for a in range(min(self.longest - b, len(text) - cut) + 1)]
        return [(b, a) for b, a in spans if b + a == 1 or (text[cut - b : cut + a] in self.ids and self.is_step(text[cut - b : cut + a]))]

    def borders(self, text: str, left: int, right: int) -> tuple[int, int] | None:
        """The first and the last word border that no piece at either cut can reach over."""
        found = [m.start() + 1 for m in re.finditer(f"[^{_OPEN}](?={_OPEN})", text[left:right])]
        return (left + found[0], left + found[-1]) if found else None

    def matrix(self, text: str, left: int, right: int) -> Matrix:
        """Max-plus matrix of ``text[left:right]``; the text reaches past both cuts. Missing entries are minus infinity."""
        borders = self.borders(text, left, right)
        ends = lambda last: {(right - s, e - right): 0.0 for e, s in last.items() if e >= right > s}
        reach_end = min(len(text), right + self.longest)
        after = ends(self.reach(text, borders[1], "", reach_end)) if borders else {}
        out: Matrix = {}
        for back, ahead in self.states(text, left):
            piece, begin = text[left - back : left + ahead], left + ahead
            if begin >= right and back:  # one piece covers the whole chunk
                out[back, ahead] = {(back + right - left, begin - right): 0.0}
            elif not borders:
                out[back, ahead] = ends(self.reach(text, begin, piece, reach_end))
            elif begin <= borders[0] and borders[0] in self.reach(text, begin, piece, borders[0]):
                out[back, ahead] = after
        return {state: row for state, row in out.items() if row}

    def chunk(self, text: str, left: int, right: int, entry: State, leave: State) -> list[int]:
        """Ids of the pieces that end after the entry piece, up to the one that covers the right cut."""
        begin, end = left + entry[1], right + leave[1]
        if begin >= end:
            return []
        previous = text[left - entry[0] : begin]
        borders = self.borders(text, left, right)
        if not borders or borders[0] < begin:
            return self.trace(text, begin, previous, end)
        return [*self.trace(text, begin, previous, borders[0]), *self.encode(text[borders[0] : borders[1]]), *self.trace(text, borders[1], "", end)]


def combine(first: Matrix, second: Matrix) -> Matrix:
    """Max-plus product of two neighbouring chunks."""
    out: Matrix = {}
    for entry, row in first.items():
        sums: dict[State, float] = {}
        for middle, a in row.items():
            for leave, b in second.get(middle, {}).items():
                sums[leave] = max(sums.get(leave, _NEVER), a + b)
        if sums:
            out[entry] = sums
    return out


def cut_states(matrices: list[Matrix]) -> list[State]:
    """The piece at every cut of a text, its start and end included."""
    prefixes = [matrices[0]]
    for matrix in matrices[1:]:
        prefixes.append(combine(prefixes[-1], matrix))
    at = (0, 0)
    states = [next(leave for leave in prefixes[-1][at] if leave[1] == 0)]
    for before, matrix in zip(reversed(prefixes[:-1]), reversed(matrices[1:])):
        states.append(max((before[at][s] + matrix[s][states[-1]], s) for s in before[at] if states[-1] in matrix.get(s, {}))[1])
    return [at, *reversed(states)]


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """The bytes of a model file; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def _opened(text: str) -> str:
    return _OPEN + text.replace(" ", _OPEN) if text else ""


def with_pieces(docs: DataFrame, model: bytes, text_column: str = "text", ids_column: str = "piece_ids", decoded_column: str | None = None) -> DataFrame:
    """Add the ids of every text's pieces, and with ``decoded_column`` also the text decoded from them.

    A null or empty text has no pieces.  A letter outside the vocabulary is written
    as its bytes.  Existing columns of these names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    added = [c for c in (ids_column, decoded_column) if c]
    docs = docs.drop(*added)
    key, found = fresh("text_number", docs.columns), fresh("found", docs.columns)
    is_long = F.coalesce(F.char_length(text_column) > CHUNK, F.lit(False))

    # One function for both columns, so that a task needs one Python process and one model.
    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, kind = _pieces(held.value), pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])
        try:
            for texts in batches:
                if not len(texts):
                    yield pa.array([], kind)
                for part in tokens.parts(pa.RecordBatch.from_arrays([texts], ["text"]), "text", PART):
                    ids = pieces.encode_all([_opened(t or "") for t in part.column("text").to_pylist()])
                    decoded = pa.array([pieces.decode(i) for i in ids] if decoded_column else [None] * len(ids), pa.string())
                    yield pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), decoded], fields=list(kind))
        finally:  # the process goes on to other tasks, which may need the memory for something else
            pieces.forget()

    # Later uses of the columns would otherwise take the encoding into themselves and run it again.
    encoded = docs.where(~is_long).withColumn(found, encode.asNondeterministic()(F.col(text_column)))
    short = encoded.select(*docs.columns, *[F.col(f"{found}.{f}").alias(c) for f, c in zip(("ids", "decoded"), added)])
    long = stored(docs.where(is_long).withColumn(key, F.monotonically_increasing_id()), "long-texts")

    window_schema = pa.schema([("number", pa.int64()), ("chunk", pa.int32()), ("window", pa.string()), ("left", pa.int32()), ("right", pa.int32())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = _pieces(held.value).longest
        for batch in batches:
            for number, text in zip(batch.column(0), batch.column(1)):
                text = _opened(text.as_py())
                for i, left in enumerate(range(0, len(text), CHUNK)):
                    right = min(left + CHUNK, len(text))
                    before = min(left, margin)
                    yield pa.RecordBatch.from_pylist(
                        [{"number": number.as_py(), "chunk": i, "window": text[left - before : right + margin], "left": before, "right": before + right - left}], window_schema
                    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(held.value)
        for batch in batches:
            found = [pieces.matrix(r["window"], r["left"], r["right"]) for r in batch.to_pylist()]
            entries = [[[*e, *s] for e, row in m.items() for s in row] for m in found]
            yield pa.RecordBatch.from_arrays([batch.column("number"), batch.column("chunk"), pa.array(entries, pa.list_(pa.list_(pa.int32())))], ["number", "chunk", "entries"])

    def scan(rows: pa.Table) -> pa.Table:
        rows, matrices = rows.sort_by("chunk"), []
        for entries in rows.column("entries").to_pylist():
            matrix: Matrix = {}
            for a, b, c, d in entries:
                matrix.setdefault((a, b), {})[c, d] = 0.0
            matrices.append(matrix)
        states = cut_states(matrices)
        return pa.table({"number": rows.column("number"), "chunk": rows.column("chunk"), "states": pa.array([[*a, *b] for a, b in zip(states, states[1:])], pa.list_(pa.int32()))})

    @F.arrow_udf("array<int>")
    def trace(window: pa.Array, left: pa.Array, right: pa.Array, states: pa.Array) -> pa.Array:
        pieces = _pieces(held.value)
        rows = zip(window.to_pylist(), left.to_pylist(), right.to_pylist(), states.to_pylist())
        return pa.array([pieces.chunk(w, a, b, tuple(s[:2]), tuple(s[2:])) for w, a, b, s in rows], pa.list_(pa.int32()))

    windows = stored(long.select(key, text_column).mapInArrow(cut, "number long, chunk int, window string, left int, right int"), "text-chunks")
    matrices = windows.repartition("number", "chunk").mapInArrow(weigh, "number long, chunk int, entries array<array<int>>")
    states = matrices.groupBy("number").applyInArrow(scan, "number long, chunk int, states array<int>")
    traced = windows.join(states, ["number", "chunk"]).select("number", "chunk", trace("window", "left", "right", "states").alias("ids"))
    whole = traced.groupBy(F.col("number").alias(key)).agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "ids"))), lambda c: c["ids"])).alias(ids_column))
    joined = long.join(whole, key).drop(key)
    if decoded_column:
        joined = joined.withColumn(decoded_column, decoded(ids_column, model, docs.sparkSession))
    return short.unionByName(joined)


def decoded(ids_column: str, model: bytes, spark: SparkSession):
    """Column with the text of a column of piece ids; null ids give null."""
    held = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        # A batch's ids are many more bytes as Python numbers, so only one text has them at a time.
        pieces, lists = _pieces(held.value), (row.as_py() for row in ids)
        return pa.array((None if row is None else pieces.decode(row) for row in lists), pa.string())

    return decode(F.col(ids_column))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again."""
    docs, model = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), read_model(spark)
    encoded = with_pieces(docs, model, decoded_column="decoded_text")
    same = F.col("decoded_text") == F.translate(F.coalesce("text", F.lit("")), _OPEN, " ")
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "decoded_text", same.alias("round_trip"))
