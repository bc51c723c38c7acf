"""SentencePiece encoding and decoding for merge-type (BPE) models.

A text is cut where no vocabulary piece can cross: before a space mark that follows
another character.  Inside each segment an agenda of adjacent symbol pairs, ordered by
piece score and then from left to right, is merged until no pair is left.  Segments
repeat, so each Python worker keeps the ones it has seen, and every segment that is
encoded for the first time is compared with the sentencepiece library.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.words import slices

SPACE = "▁"
#: Segments kept per worker; beyond it the memory starts afresh.
KEPT_SEGMENTS = 1_000_000
#: Segments up to this many characters are merged together, longer ones one by one.
LONG_SEGMENT = 64
#: Characters encoded per output batch; a longer text makes a batch of its own.
BATCH_CHARS = 1_000_000


class MergeModel:
    """The vocabulary of a merge-type model with encoding and decoding by it."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto()
        spec.ParseFromString(model)
        kinds = proto.ModelProto.SentencePiece
        norm = spec.normalizer_spec
        if spec.trainer_spec.model_type != proto.TrainerSpec.BPE:
            raise ValueError("only merge-type (BPE) models can be used")
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.escape_whitespaces:
            raise ValueError("only models that keep characters and white space as they are can be used")
        if {kinds.USER_DEFINED, kinds.UNUSED} & {p.type for p in spec.pieces}:
            raise ValueError("models with user-defined or unused pieces cannot be used")
        self.library = SentencePieceProcessor(model_proto=model)
        self.prefix = norm.add_dummy_prefix
        self.end_id = self.library.eos_id()
        self.unknown_id = self.library.unk_id()
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self.scores = {p.piece: -p.score for p in spec.pieces if p.type == kinds.NORMAL}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.texts = [p.piece.replace(SPACE, " ") if p.type == kinds.NORMAL else "" for p in spec.pieces]
        self.texts[self.unknown_id] = spec.trainer_spec.unk_surface
        for byte, i in self.byte_ids.items():  # bytes above 127 travel as lone surrogates until the text is whole
            self.texts[i] = chr(byte if byte < 128 else 0xDC00 + byte)
        crossed = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        self.segments = re.compile("(?s).+" if crossed else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall
        self.seen: dict[str, tuple[int, ...]] = {}
        # Symbols are piece ids, and beyond them characters that are no piece themselves.
        self.pieces = [p.piece for p in spec.pieces]
        self.symbol_of = np.arange(0x110000, dtype=np.int64) + len(self.pieces)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        symbol = lambda part: self.ids.get(part, int(self.symbol_of[ord(part)]) if len(part) == 1 else None)
        pairs = sorted((a << 32 | b, self.scores[p], i) for p, i in self.ids.items() for k in range(1, len(p))
                       if (a := symbol(p[:k])) is not None and (b := symbol(p[k:])) is not None)
        keys, ranks, merged = zip(*pairs)
        self.pair_keys, self.pair_ranks, self.pair_pieces = np.array(keys), np.array(ranks), np.array(merged)

    def merge(self, segment: str) -> list[int]:
        """Ids of one segment: the best-scored adjacent pair merges first, the leftmost of equals."""
        scores = self.scores
        symbols: list[str] = list(segment)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(scores[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in scores]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if not symbols[left] or right == n or symbols[left] + symbols[right] != pair:
                continue  # one of the two has merged with another symbol meanwhile
            symbols[left], symbols[right] = pair, ""
            after[left] = follower = after[right]
            if follower < n:
                before[follower] = left
                if (wider := pair + symbols[follower]) in scores:
                    heapq.heappush(agenda, (scores[wider], left, wider))
            if (leader := before[left]) >= 0 and (wider := symbols[leader] + pair) in scores:
                heapq.heappush(agenda, (scores[wider], leader, wider))
        return self.spelled(filter(None, symbols))

    def spelled(self, symbols: Iterable[str]) -> list[int]:
        """Ids of symbols that no longer merge; one outside the vocabulary is spelled in bytes."""
        out: list[int] = []
        for symbol in symbols:
            if (i := self.ids.get(symbol)) is not None:
                out.append(i)
            elif self.byte_ids:
                out.extend(self.byte_ids[b] for b in symbol.encode())
            elif not out or out[-1] != self.unknown_id:
                out.append(self.unknown_id)  # neighbouring unknown characters make one piece
        return out

    def merge_together(self, segments: list[str]) -> Iterator[tuple[str, list[int]]]:
        """``merge`` for many segments of one length, each with its agenda in a row of ranks.

        A round merges the first best pair of every row, so all rows lose one symbol and
        the arrays stay rectangular; rows without a pair left are given out.
        """
        size = len(self.texts)
        names = np.array(segments, object)
        symbols = self.symbol_of[np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)].reshape(len(segments), -1)
        ranks, merged = self.look_up(symbols[:, :-1], symbols[:, 1:])
        while len(names):
            rows = np.arange(len(names))
            at = ranks.argmin(axis=1) if ranks.shape[1] else rows * 0
            done = ranks[rows, at] == np.inf if ranks.shape[1] else rows == rows
            strange = (symbols[done] >= size).any(axis=1)
            for name, ids, odd in zip(names[done], symbols[done].tolist(), strange):
                yield name, self.spelled(self.pieces[i] if i < size else chr(i - size) for i in ids) if odd else ids
            names, symbols, ranks, merged, at = (x[~done] for x in (names, symbols, ranks, merged, at))
            if not len(names):
                return
            rows = np.arange(len(names))
            symbols[rows, at] = merged[rows, at]
            kept = np.ones(symbols.shape, bool)
            kept[rows, at + 1] = False
            symbols = symbols[kept].reshape(len(names), -1)
            kept = np.ones(ranks.shape, bool)
            kept[rows, at] = False
            ranks, merged = (x[kept].reshape(len(names), -1) for x in (ranks, merged))
            for left in (at - 1, at):
                r = rows[(left >= 0) & (left < ranks.shape[1])]
                ranks[r, left[r]], merged[r, left[r]] = self.look_up(symbols[r, left[r]], symbols[r, left[r] + 1])

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (infinite if they don't merge) and merged piece of symbol pairs."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, wanted), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == wanted, self.pair_ranks[at], np.inf), self.pair_pieces[at]

    def learn(self, segments: set[str]) -> None:
        """Encode segments not seen before and compare them with the library."""
        new = list(segments - self.seen.keys())
        if len(self.seen) + len(new) > KEPT_SEGMENTS:
            self.seen.clear()
            new = list(segments)
        for length, alike in groupby(sorted(new, key=len), len):
            if length <= LONG_SEGMENT:
                self.seen.update((s, tuple(ids)) for s, ids in self.merge_together(list(alike)))
            else:
                self.seen.update((s, tuple(self.merge(s))) for s in alike)
        # The library puts a space mark before each text; a lone mark has nothing to merge.
        checked = [s for s in new if len(s) > 1 and (not self.prefix or s[0] == SPACE)]
        expected = self.library.encode([s[self.prefix:] for s in checked], num_threads=1)
        for segment, ids in zip(checked, expected):
            if self.seen[segment] != tuple(ids):
                raise ValueError(f"encoding differs from the sentencepiece library for {segment[:80]!r}")

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts, each closed by the end id."""
        cut = [self.segments((SPACE * self.prefix + t if t else "").replace(" ", SPACE)) for t in texts]
        self.learn(set(chain.from_iterable(cut)))
        ids_of = self.seen.__getitem__
        return [[*chain.from_iterable(map(ids_of, parts)), self.end_id] for parts in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of ids: control pieces are silent, byte pieces join to characters."""
        text = "".join(map(self.texts.__getitem__, ids))
        if self.prefix and text[:1] == " ":
            text = text[1:]
        try:
            text.encode()
        except UnicodeEncodeError:
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text


def encode_and_decode(df: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns one row per input row: the key, ``ids`` (array of int, closed by the end id)
    and ``decoded``.  A null or empty text has only the end id and decodes to the empty
    text.  Repeated rows stay repeated, and other columns of the input are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = MergeModel(model)
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            for start, end in slices(texts, BATCH_CHARS):
                coded = bpe.encode(texts[start:end])
                offsets = np.fromiter(accumulate(map(len, coded), initial=0), np.int32, len(coded) + 1)
                values = np.fromiter(chain.from_iterable(coded), np.int32, offsets[-1])
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(start, end - start), pa.ListArray.from_arrays(offsets, values), pa.array(map(bpe.decode, coded), pa.string())],
                    names=[key, "ids", "decoded"])

    source = df.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, ids array<int>, decoded string")
