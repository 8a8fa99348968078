"""Streaming encoder and decoder for SentencePiece models.

Texts are segmented by dynamic programming over their characters: every
position keeps one back pointer to where its last piece begins. Only the last
positions, as many as the longest piece has characters, can still be reached
by a later piece. As soon as the paths of all of these pass one boundary,
the ids before it are final and are handed out, so memory does not grow with
the text.

* Unigram models: the path of highest total score, as Viterbi finds it.
* BPE models: a prefix has exactly one encoding. A piece may follow the
  encoding of the prefix before it if the last piece there and the new one
  stay apart when merged by themselves; the first such piece is the back
  pointer. This gives the ids that merging the whole text gives.

All paths meet between words, so words new to a batch are encoded side by side:
each step of the program is one array operation over all of them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
#: More than any vocabulary has pieces.
ID_SPAN = 1 << 32
#: Positions kept before looking for the boundary where all paths meet.
WINDOW = 256
ID_TYPE = np.dtype("<i4")
#: Longest part that is remembered, and characters of text whose parts are held at once.
LONGEST_KNOWN, TEXT_BLOCK = 64, 1 << 20
#: Slots that remember whether two pieces may be neighbours, and room for a code point.
PAIR_SLOTS, POINT_BITS = 1 << 20, 21
#: Runs of letters, or of other characters, each with the spaces before it; line breaks alone.
PARTS = regex.compile(r"▁*(?:\p{L}+|[^\p{L}▁\n]+)|▁+|\n")


class PieceModel:
    """Pieces, scores and text rules of a SentencePiece model file."""

    def __init__(self, model: bytes, remember: int = 250_000):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.kind = proto.trainer_spec.model_type
        rules = proto.normalizer_spec
        if self.kind not in (UNIGRAM, BPE) or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only unigram and BPE models that keep the text as it is can be streamed")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.pieces = [p.piece for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)}
        self.score = [p.score for p in proto.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        spelling = {UNKNOWN: lambda p: " ⁇ ".encode(), BYTE: lambda p: bytes([int(p[3:5], 16)]), NORMAL: str.encode, USER_DEFINED: str.encode}
        #: The bytes each id stands for; control pieces have none.
        self.spelled = [spelling.get(p.type, lambda p: b"")(p.piece) for p in proto.pieces]
        self.worst = min((self.score[i] for i in self.ids.values()), default=0.0) - UNKNOWN_PENALTY
        self.remember = remember
        #: The ids of parts met before, as 32-bit integers: about 200 bytes a part.
        self.known: dict[str, bytes] = {}
        self.stays: dict[int, bool] = {}
        self.traces: dict[int, tuple] = {}

    # What only encoding needs is made when it first does.

    @cached_property
    def heads(self) -> dict[str, int]:
        """Every beginning of a piece, with the piece's id or -1: says when a longer piece can't come."""
        return {p[:n]: -1 for p in self.ids for n in range(1, len(p))} | self.ids

    @cached_property
    def parts(self) -> regex.Pattern | None:
        """No piece joins what PARTS keeps apart, in the usual vocabularies: all paths meet there,
        so the parts are encoded alone and remembered."""
        return PARTS if all(len(PARTS.findall(p)) == 1 for p in self.ids) else None

    @cached_property
    def side_by_side(self) -> SideBySide | None:
        return SideBySide(self) if self.parts and self.kind == BPE else None

    def trace(self, piece: int) -> tuple[bool, list, list]:
        """How merging the best pair again and again builds a piece from its characters.

        Returns whether it is reached, and for its first and its last part in
        turn (the lowest score merged to get there, the part).
        """
        if piece in self.traces:
            return self.traces[piece]
        parts = list(self.pieces[piece])
        first, last = [(0.0, parts[0])], [(0.0, parts[-1])]
        low_first = low_last = float("inf")
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                joined = self.ids.get(parts[i] + parts[i + 1])
                if joined is not None and (best is None or self.score[joined] > best):
                    best, at = self.score[joined], i
            if best is None:
                break
            low_first, low_last = min(low_first, best), min(low_last, best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                first.append((low_first, parts[0]))
                low_first = float("inf")
            if at == len(parts) - 1:
                last.append((low_last, parts[-1]))
                low_last = float("inf")
        end = (float("-inf"), "")
        self.traces[piece] = len(parts) == 1, [*first, end], [*last, end]
        return self.traces[piece]

    def apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring pieces stay as they are when merged from their characters."""
        ends, heads = self.trace(left)[2], self.trace(right)[1]
        i = j = 0
        while True:
            next_left, next_right = ends[i + 1][0], heads[j + 1][0]
            joined = self.ids.get(ends[i][1] + heads[j][1])
            # of equal scores, the leftmost pair merges first
            if joined is not None and self.score[joined] > next_left and self.score[joined] >= next_right:
                return False
            if next_left == next_right == float("-inf"):
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def follows(self, left: int, right: int) -> bool:
        """``apart``, remembered; left -1: whether the right piece is reached at all."""
        stays = self.trace(right)[0] if left < 0 else self.apart(left, right)
        if len(self.stays) >= self.remember:
            self.stays.clear()
        self.stays[left * ID_SPAN + right] = stays
        return stays

    def segment(self, text: str) -> Iterator[str]:
        """The pieces of ``text``, each handed out once no later piece can change it."""
        step = self._extend_bpe if self.kind == BPE else self._extend_unigram
        done, back = 0, {0: (0, -1, 0.0)}  # of every position not handed out: its last piece's start and id, the score
        for begin in range(len(text)):
            step(text, begin, back)
            if len(back) > WINDOW and not begin % 64:
                meet = self.meeting(back, begin + 1, done)
                if meet > done:
                    yield from self.path(text, back, done, meet)
                    back = {p: v for p, v in back.items() if p >= meet}
                    done = meet
        yield from self.path(text, back, done, len(text))

    def _extend_bpe(self, text: str, begin: int, back: dict) -> None:
        left = back[begin][1]
        heads, stays = self.heads, self.stays
        for end in range(begin + 1, len(text) + 1):
            piece = heads.get(text[begin:end])
            if piece is None:
                if end == begin + 1:
                    back[end] = (begin, -1, 0.0)  # an unknown character merges with nothing
                return
            if piece >= 0 and end not in back:
                if (own := stays.get(piece - ID_SPAN)) is None:
                    own = self.follows(-1, piece)
                if own and left >= 0 and (own := stays.get(left * ID_SPAN + piece)) is None:
                    own = self.follows(left, piece)
                if own:
                    back[end] = (begin, piece, 0.0)
            elif piece < 0 and end == begin + 1 and end not in back:
                back[end] = (begin, -1, 0.0)

    def _extend_unigram(self, text: str, begin: int, back: dict) -> None:
        before = back[begin][2]
        for end in range(begin + 1, len(text) + 1):
            piece = self.heads.get(text[begin:end])
            if piece is None and end > begin + 1:
                return
            if piece is None or piece < 0:
                if end > begin + 1:
                    continue
                piece, score = -1, before + self.worst
            else:
                score = before + self.score[piece]
            if end not in back or score > back[end][2]:
                back[end] = (begin, piece, score)

    @staticmethod
    def meeting(back: dict, begin: int, done: int) -> int:
        """The last boundary on the paths of all positions a later piece can start from."""
        open_ends = {p for p in back if p >= begin}
        while len(open_ends) > 1:
            last = max(open_ends)
            open_ends.remove(last)
            open_ends.add(max(done, back[last][0]))
        return open_ends.pop()

    @staticmethod
    def path(text: str, back: dict, done: int, end: int) -> list[str]:
        cuts = [end]
        while cuts[-1] > done:
            cuts.append(back[cuts[-1]][0])
        return [text[a:b] for b, a in zip(cuts[-2::-1], cuts[:0:-1], strict=True)]

    def part_ids(self, text: str) -> Iterator[int]:
        for piece in self.segment(text):
            if (known := self.ids.get(piece)) is not None:
                yield known
            elif self.bytes:
                yield from (self.bytes[b] for b in piece.encode())
            else:
                yield self.unknown

    def encode(self, text: str) -> list[int]:
        text = (self.prefix + text.replace(" ", SPACE)) if text else ""
        if not self.parts:
            return list(self.part_ids(text))
        blocks = (self.block_ids([self.parts.findall(block)])[0] for block in text_blocks(text))
        return np.frombuffer(b"".join(blocks), ID_TYPE).tolist()

    def encode_all(self, texts: list[str | None]) -> list[list[int] | None]:
        """``encode`` of every text."""
        return [None if ids is None else np.frombuffer(ids, ID_TYPE).tolist() for ids in self.encode_bytes(texts)]

    def encode_bytes(self, texts: list[str | None]) -> list[bytes | None]:
        """``encode`` of every text, as 32-bit integers; short texts share one look at their new parts."""
        out: list[bytes | None] = [None if t is None else b"" for t in texts]
        held: dict[int, list[str]] = {}
        size = 0
        for i, text in enumerate(texts):
            if text and (not self.parts or len(text) > TEXT_BLOCK):
                out[i] = np.array(self.encode(text), ID_TYPE).tobytes()
            elif text:
                held[i] = self.parts.findall(self.prefix + text.replace(" ", SPACE))
                size += len(text)
            if held and (size > TEXT_BLOCK or i == len(texts) - 1):
                for j, ids in zip(held, self.block_ids(list(held.values())), strict=True):
                    out[j] = ids
                held, size = {}, 0
        return out

    def block_ids(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of texts given as parts."""
        known = self.known
        if len(known) >= self.remember:
            known.clear()
        new = list(set(chain.from_iterable(texts)).difference(known))
        if self.side_by_side:
            known.update(self.side_by_side.encode([p for p in new if len(p) <= LONGEST_KNOWN]))
        known.update((p, np.fromiter(self.part_ids(p), ID_TYPE).tobytes()) for p in new if p not in known)
        out = [b"".join(map(known.__getitem__, parts)) for parts in texts]
        for part in new:
            if len(part) > LONGEST_KNOWN:
                del known[part]
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; without byte pieces, unknown characters read as the unknown mark."""
        text = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")
        return text[len(self.prefix) :].replace(SPACE, " ") if text.startswith(self.prefix) else text.replace(SPACE, " ")

    def encode_column(self, texts: pa.Array) -> pa.Array:
        rows = self.encode_bytes(texts.to_pylist())
        offsets = np.cumsum([0, *(len(r or b"") // 4 for r in rows)])
        ids = np.frombuffer(b"".join(r for r in rows if r), ID_TYPE)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids), mask=pa.array([r is None for r in rows]))

    def decode_column(self, rows: pa.Array) -> pa.Array:
        first, offsets = rows.offsets[0].as_py(), rows.offsets.to_pylist()
        ids = rows.values.slice(first, offsets[-1] - first).to_numpy(zero_copy_only=False).tolist()
        spans = zip(offsets, offsets[1:], rows.is_valid().to_pylist(), strict=False)
        return pa.array([self.decode(ids[a - first : b - first]) if valid else None for a, b, valid in spans], pa.string())


def text_blocks(text: str) -> Iterator[str]:
    """``text`` cut before the first space of a run, where a part always begins."""
    begin = 0
    while len(text) - begin > TEXT_BLOCK:
        end = text.find(SPACE, begin + TEXT_BLOCK)
        while end > 0 and text[end - 1] == SPACE:
            end = text.find(SPACE, end + 1)
        if end < 0:
            break
        yield text[begin:end]
        begin = end
    yield text[begin:]


class SideBySide:
    """The dynamic program of a BPE model over many short parts at once."""

    def __init__(self, model: PieceModel):
        self.model = model
        nodes = {"": 0} | {head: i for i, head in enumerate(model.heads, 1)}
        steps = np.array([(nodes[h[:-1]] << POINT_BITS) | ord(h[-1]) for h in model.heads], np.int64)
        order = np.argsort(steps)
        self.steps, self.target = steps[order], order + 1
        self.piece_at = np.array([-1, *model.heads.values()], np.int64)
        self.reached = np.full(len(model.pieces), -1, np.int8)
        self.pairs, self.apart = np.full(PAIR_SLOTS, -1, np.int64), np.zeros(PAIR_SLOTS, bool)

    def matches(self, points: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(begin, end, piece) of every piece in the parts, short pieces first."""
        begin, node, found, length = np.arange(len(points)), np.zeros(len(points), np.int64), [], 0
        while len(begin):
            key = (node << POINT_BITS) | points[begin + length]
            at = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            hit = self.steps[at] == key
            begin, node, length = begin[hit], self.target[at[hit]], length + 1
            piece = self.piece_at[node]
            found.append((begin[piece >= 0], begin[piece >= 0] + length, piece[piece >= 0]))
            more = begin + length < stop[begin]
            begin, node = begin[more], node[more]
        begin, end, piece = (np.concatenate(c) for c in zip(*found, strict=True))
        for p in np.unique(piece[self.reached[piece] < 0]).tolist():
            self.reached[p] = self.model.trace(p)[0]
        own = self.reached[piece] > 0
        return begin[own], end[own], piece[own]

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        code = left * len(self.model.pieces) + right
        slot = (code * 0x9E3779B97F4A7C1 >> 20) & (PAIR_SLOTS - 1)
        out, new = self.apart[slot], self.pairs[slot] != code
        if new.any():
            codes, first, back = np.unique(code[new], return_index=True, return_inverse=True)
            answers = np.array([self.model.apart(*divmod(c, len(self.model.pieces))) for c in codes.tolist()], bool)
            out[new] = answers[back]
            kept, one = np.unique(slot[new][first], return_index=True)  # one pair per slot
            self.pairs[kept], self.apart[kept] = codes[one], answers[one]
        return out

    def encode(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        """(part, ids as 32-bit integers) of the parts without unknown characters."""
        if not parts:
            return
        lengths = np.array([len(p) for p in parts])
        points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        stops = np.cumsum(lengths)
        starts, stop = stops - lengths, np.repeat(stops, lengths)
        start = np.repeat(starts, lengths)
        begin, end, piece = self.matches(points, stop)
        depth = end - start[begin]
        order = np.argsort(depth, kind="stable")
        begin, end, piece = begin[order], end[order], piece[order]
        bounds = np.searchsorted(depth[order], np.arange(1, lengths.max() + 2))
        # back pointers: the last piece before each boundary, and where it begins
        last, since = np.full(len(points), -1, np.int64), np.arange(len(points))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            left = np.where(begin[a:b] > start[begin[a:b]], last[begin[a:b] - 1], -1)
            fits = left < 0
            fits[~fits] = self.stay_apart(left[~fits], piece[a:b][~fits])
            last[end[a:b][fits] - 1], since[end[a:b][fits] - 1] = piece[a:b][fits], begin[a:b][fits]
        on_path, at, floor = np.zeros(len(points), bool), stops, starts
        while len(at):
            on_path[at - 1] = True
            at = since[at - 1]
            at, floor = at[at > floor], floor[at > floor]
        ids, cuts = last[on_path], np.concatenate([[0], np.cumsum(on_path)[stops - 1]])
        unknown = np.logical_or.reduceat(ids < 0, cuts[:-1]).tolist()
        ids, cuts = ids.astype(ID_TYPE).tobytes(), (4 * cuts).tolist()
        yield from ((p, ids[a:b]) for p, a, b, u in zip(parts, cuts, cuts[1:], unknown, strict=False) if not u)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with (pieces array<int>) added; null stays null, empty gives no ids."""
    return _apply(docs, model, text, "pieces", "array<int>", "encode_column")


def decode_pieces(docs: DataFrame, model: bytes, pieces: str = "pieces") -> DataFrame:
    """``docs`` with (decoded string) added: the text of each row's ids."""
    return _apply(docs, model, pieces, "decoded", "string", "decode_column")


def _apply(docs: DataFrame, model: bytes, source: str, name: str, kind: str, action: str) -> DataFrame:
    plain = [c for c in docs.columns if c != name]
    column = plain.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = getattr(PieceModel(model), action)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                yield pa.RecordBatch.from_arrays([*part.columns, apply(part.column(column))], [*part.schema.names, name])

    return docs.select(*plain).mapInArrow(run, docs.select(*plain).schema.add(name, _type(kind)))


def _type(kind: str):
    from pyspark.sql.types import ArrayType, IntegerType, StringType

    return ArrayType(IntegerType()) if kind == "array<int>" else StringType()


def document_pieces(spark, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document's piece ids, and whether they decode to its text."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.col("text").cast("string"))
    decoded = decode_pieces(encode_texts(docs, model), model)
    return decoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))
