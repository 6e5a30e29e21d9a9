"""Encoding to and decoding from a merge-type (BPE) SentencePiece vocabulary.

A text's characters start as one symbol each. An agenda holds every adjacent pair of symbols whose
joined text is a vocabulary piece; the pair with the highest score is merged, the leftmost first
among equals, until none is left. Characters outside the vocabulary become byte pieces.

Two facts keep this cheap for large corpora. No merge can cross a pair of neighbouring characters
that stand together in no piece, so each text falls into short units there; and most units recur, so
a batch merges each distinct unit once, all units of like length side by side in arrays.

The rules are those of the sentencepiece library for vocabularies without normalisation rules or
user-defined pieces. The library itself encodes one document of every batch; a difference stops the
job.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm.textbatch import CHUNK_BYTES, Texts, runs, split

SPACE = "▁"
NEVER = np.int32(2**31 - 1)
#: A character that is no piece of its own has this number plus its codepoint as its symbol.
NO_PIECE = 1 << 21
LONGEST_ROW = 32
DECODE_IDS = 200_000


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the given slices, one slice after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class PieceCodec:
    """The agenda encoder and the decoder of one vocabulary."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        byte_ids = [i for i in range(size) if self.library.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the vocabulary has no byte pieces for unknown characters")
        special = {i for i in range(size) if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i)}
        text_ids = {p: i for i, p in enumerate(pieces) if i not in special and not self.library.is_byte(i)}
        self.byte_ids = np.array(byte_ids, np.int32)

        letters = sorted({c for p in text_ids for c in p})
        symbols = {c: NO_PIECE + ord(c) for c in letters} | text_ids
        #: Codepoint to its number among the vocabulary's characters; 0: in no piece.
        self.letter = np.zeros(0x110000, np.uint16)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.letter[ord(" ")] = self.letter[ord(SPACE)]
        self.symbol = np.array([-1, *(symbols[c] for c in letters)], np.int32)
        self.joined = np.zeros((len(letters) + 1, len(letters) + 1), bool)

        scores = {p: self.library.get_score(i) for p, i in text_ids.items()}
        order = {s: k for k, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = {}
        for piece, i in text_ids.items():
            at = self.letter[[ord(c) for c in piece]]
            self.joined[at[:-1], at[1:]] = True
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 24 | right] = (order[scores[piece]], i)
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks, self.pair_pieces = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32).reshape(-1, 2).T

        surface = [b"" if i in special else bytes([byte_ids.index(i)]) if self.library.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.surface_ends = np.cumsum([len(x) for x in surface])
        self.surface_lengths = np.array([len(x) for x in surface])
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.end_id = self.library.eos_id()

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left.astype(np.int64) << 24 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], NEVER), self.pair_pieces[at]

    def _merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Merge many short units at once; each row holds a unit's symbols, then -1."""
        out, live = rows.copy(), np.arange(len(rows))
        ranks = self._look_up(rows[:, :-1], rows[:, 1:])[0]
        columns = np.arange(rows.shape[1])
        while len(live):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(live)), at]
            if (best == NEVER).any():
                out[live[best == NEVER]] = rows[best == NEVER]
                go = best != NEVER
                rows, ranks, live, at = rows[go], ranks[go], live[go], at[go]
                if not len(live):
                    break
            n = np.arange(len(live))
            piece = self._look_up(rows[n, at], rows[n, at + 1])[1]
            behind = columns > at[:, None]
            rows = np.where(behind, np.c_[rows[:, 1:], np.full(len(live), -1, np.int32)], rows)
            rows[n, at] = piece
            ranks = np.where(behind[:, :-1], np.c_[ranks[:, 1:], np.full(len(live), NEVER)], ranks)
            ranks[n, at] = self._look_up(piece, rows[n, np.minimum(at + 1, len(columns) - 1)])[0]
            ranks[at == len(columns) - 2, -1] = NEVER
            before = np.flatnonzero(at)
            ranks[before, at[before] - 1] = self._look_up(rows[before, at[before] - 1], piece[before])[0]
        return out

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one long unit with a heap as its agenda."""
        follow, lead = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(symbols) and (found := self.pairs.get(symbols[i] << 24 | symbols[j])):
                heapq.heappush(agenda, (found[0], i, symbols[i], symbols[j], found[1]))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while agenda:
            _, i, left, right, piece = heapq.heappop(agenda)
            j = follow[i]
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j], follow[i] = piece, -1, follow[j]
            if follow[j] < len(symbols):
                lead[follow[j]] = i
            offer(lead[i], i)
            offer(i, follow[i])
        return [s for s in symbols if s >= 0]

    def _as_bytes(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put byte pieces in the place of characters that are no piece."""
        missing = np.flatnonzero(symbols >= NO_PIECE)
        if not len(missing):
            return symbols, counts
        spelled = [chr(c - NO_PIECE).encode() for c in symbols[missing].tolist()]
        sizes = np.ones(len(symbols), np.int64)
        sizes[missing] = [len(x) for x in spelled]
        out = np.repeat(symbols, sizes)
        out[np.repeat(symbols >= NO_PIECE, sizes)] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return out, np.add.reduceat(sizes, np.cumsum(counts) - counts)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each text), without an end id."""
        full = texts.lengths > 0
        spaced = Texts(np.insert(texts.data, texts.offsets[:-1][full], 32), texts.offsets + np.r_[0, np.cumsum(full)])
        if not spaced.long:
            return self._encode_spaced(spaced)
        parts = [self._encode_spaced(Texts(part, np.array([0, len(part)])))[0] for part in self._blocks(spaced.data)]
        return np.concatenate(parts), np.array([sum(map(len, parts))])

    def _blocks(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """Cut a long text at places that no piece spans."""
        start = 0
        at = np.flatnonzero((data & 0xC0) != 0x80)
        for place in range(CHUNK_BYTES, len(at), CHUNK_BYTES):
            near = at[place : place + CHUNK_BYTES]
            letter = self.letter[np.frombuffer(data[near[0] : near[-1]].tobytes().decode().encode("utf-32-le"), np.uint32)]
            apart = np.flatnonzero(~self.joined[letter[:-1], letter[1:]])
            if len(apart):
                yield data[start : near[apart[0] + 1]]
                start = near[apart[0] + 1]
        yield data[start:]

    def _encode_spaced(self, spaced: Texts) -> tuple[np.ndarray, np.ndarray]:
        full = spaced.lengths > 0
        code = np.frombuffer(spaced.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        if not len(code):
            return np.zeros(0, np.int32), np.zeros(len(spaced), np.int64)
        at = np.flatnonzero((spaced.data & 0xC0) != 0x80)
        letter = self.letter[code]
        symbol = np.where(letter > 0, self.symbol[letter], NO_PIECE + code.astype(np.int32))
        new = np.r_[True, ~self.joined[letter[:-1], letter[1:]]]
        new[np.searchsorted(at, spaced.offsets[:-1][full])] = True

        first = np.flatnonzero(new)
        starts = at[first]
        _, sample, unit = np.unique(spaced.hash_spans(starts, np.r_[starts[1:], len(spaced.data)]), return_index=True, return_inverse=True)
        lengths = np.diff(np.r_[first, len(code)])[sample]
        begin = first[sample]
        order, parts, counts = [], [], []
        for least, most in ((1, 1), (2, 4), (5, 8), (9, 16), (17, LONGEST_ROW)):
            rows = np.flatnonzero((lengths >= least) & (lengths <= most))
            cells = np.minimum(begin[rows, None] + np.arange(most), len(code) - 1)
            merged = np.where(np.arange(most) < lengths[rows, None], symbol[cells], -1)
            if most > 1 and len(rows):
                merged = self._merge_rows(merged)
            order.append(rows)
            parts.append(merged[merged >= 0])
            counts.append((merged >= 0).sum(1))
        for row in np.flatnonzero(lengths > LONGEST_ROW):
            ids = self._merge_long(symbol[begin[row] : begin[row] + lengths[row]].tolist())
            order.append([row])
            parts.append(np.array(ids, np.int32))
            counts.append([len(ids)])

        pool, sizes = self._as_bytes(np.concatenate(parts), np.concatenate(counts))
        place = np.empty(len(sample), np.int64)
        place[np.concatenate(order)] = np.arange(len(sample))
        unit = place[unit]
        ends = np.r_[0, np.cumsum(sizes[unit])]
        bounds = np.searchsorted(starts, spaced.offsets)
        return pool[ragged((np.cumsum(sizes) - sizes)[unit], sizes[unit])], ends[bounds[1:]] - ends[bounds[:-1]]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each sequence of ids."""
        lengths = self.surface_lengths[ids]
        data = self.surface[ragged(self.surface_ends[ids] - lengths, lengths)].tobytes()
        ends = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(counts)]]
        id_ends = np.r_[0, np.cumsum(counts)]
        out = []
        for i in range(len(counts)):
            text = data[ends[i] : ends[i + 1]]
            try:
                out.append((text[1:] if text[:1] == b" " else text).decode())
            except UnicodeDecodeError:  # byte pieces that spell no character
                out.append(self.library.decode(ids[id_ends[i] : id_ends[i + 1]].tolist()))
        return out


@lru_cache(2)
def codec_of(model: bytes) -> PieceCodec:
    """The codec of a vocabulary, built once per Python process."""
    return PieceCodec(model)


def probe(texts: Texts) -> int:
    """The text to check against the library: of median length among those that aren't empty."""
    order = np.argsort(texts.lengths, kind="stable")
    empty = len(texts) - np.count_nonzero(texts.lengths)
    return int(order[(empty + len(texts) - 1) // 2])


def encode(df: DataFrame, model: bytes, text: str = "text", ids: str = "ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns and each text's ids, closed by the end id. A null text counts as empty.

    In every chunk, one text that isn't too long for it is encoded by the library too and compared."""
    schema = df.select(*keep).schema.add(ids, T.ArrayType(T.IntegerType()))

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in batches:
            for first, end, texts in split(batch.column(0)):
                flat, counts = codec.encode(texts)
                stops = np.cumsum(counts)
                i = probe(texts)
                if not texts.long and codec.library.encode(texts.text(i).decode()) != flat[stops[i] - counts[i] : stops[i]].tolist():
                    raise ValueError(f"the sentencepiece library encodes a text of {texts.lengths[i]} bytes otherwise")
                flat = np.insert(flat, stops, codec.end_id)
                column = pa.ListArray.from_arrays(np.r_[0, stops + np.arange(1, len(stops) + 1)].astype(np.int32), flat)
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns[1:], column], [*keep, ids])

    return df.select(df[text], *(df[c] for c in keep)).mapInArrow(over, schema)


def decode(df: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns and the text that each row's ids stand for. Null ids give an empty text."""
    schema = df.select(*keep).schema.add(text, "string")

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in batches:
            counts = batch.column(0).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            part = np.cumsum(counts) // DECODE_IDS
            cuts = [*runs(part).tolist(), len(part)]
            for first, end in zip(cuts[:-1], cuts[1:]):
                rows = batch.slice(first, end - first)
                texts = codec.decode(rows.column(0).flatten().to_numpy(), counts[first:end])
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], pa.array(texts, pa.string())], [*keep, text])

    return df.select(df[ids], *(df[c] for c in keep)).mapInArrow(over, schema)


def encoded_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document, how many ids it has, and digests of its ids and of the text decoded from them.

    Equal digests on two clusters, or before and after an upgrade, mean equal training data."""
    encoded = encode(docs, model)
    id_text = F.array_join(F.col("ids").cast("array<string>"), " ")
    with_digest = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(id_text, 256).alias("ids_sha256"))
    decoded = decode(with_digest, model, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
