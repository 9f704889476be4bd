"""SentencePiece encoding by merging symbol pairs in score order.

A merge-type vocabulary gives every piece a score.  Encoding starts from single
characters and keeps an agenda of adjacent pairs that form a piece: the best
score merges first, the leftmost of equals, and each merge puts its two new
pairs on the agenda.  Characters outside the vocabulary become byte pieces.

No piece spans the start of a word, so words are encoded on their own and
remembered per Python worker.  In each Arrow batch, the new words that follow a
space are compared with the sentencepiece library; a difference is an error,
never a silent fallback.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Words in each half of a Python worker's memory.  When one half is full the other starts afresh, so words in use stay.
REMEMBERED_WORDS = 150_000


def default_model() -> str:
    """The merge-type model in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PairMerger:
    """Encoder and decoder over one merge-type SentencePiece model."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = sp = SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(sp.get_piece_size())
                 if not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.costs = {sp.id_to_piece(i): -sp.get_score(i) for i in plain}
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        longer = [p for p in self.ids if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in longer):
            raise ValueError("this vocabulary has pieces that span words")
        alone = "".join(c for c in "\n\t\r" if not any(c in p for p in longer))
        self.word = re.compile(f"[{alone}]|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" if alone else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of one word (or any text without the library's normalisation)."""
        symbols, costs = list(word), self.costs
        left, right = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        agenda = [(costs[p], i, p) for i in range(len(symbols) - 1) if (p := symbols[i] + symbols[i + 1]) in costs]
        heapq.heapify(agenda)
        while agenda:
            _, i, piece = heapq.heappop(agenda)
            j = right[i]
            if not symbols[i] or j >= len(symbols) or symbols[i] + symbols[j] != piece:
                continue  # one of the two symbols has merged with another meanwhile
            symbols[i], symbols[j] = piece, ""
            right[i] = after = right[j]
            if after < len(symbols):
                left[after] = i
                if (p := piece + symbols[after]) in costs:
                    heapq.heappush(agenda, (costs[p], i, p))
            before = left[i]
            if before >= 0 and (p := symbols[before] + piece) in costs:
                heapq.heappush(agenda, (costs[p], before, p))
        ids = []
        for s in filter(None, symbols):
            ids.extend([self.ids[s]] if s in self.ids else [self.byte_ids[b] for b in s.encode()])
        return ids

    def _learn(self, words: set[str]) -> None:
        fresh = {w: self.merge(w) for w in words}
        # The library puts a space mark before a text, so it is given words without their own.
        marked = [w for w in fresh if w[0] == SPACE and len(w) > 1]
        for word, ids in zip(marked, self.library.encode([w[1:] for w in marked], num_threads=1)):
            if ids != fresh[word]:
                raise ValueError(f"the library encodes {word!r} as {ids}, merging gives {fresh[word]}")
        self.known.update((w, np.array(ids, "<u4").tobytes()) for w, ids in fresh.items())

    def encode(self, texts: list[str | None], begin: bool = True, end: bool = True) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; null counts as empty."""
        split = [self.word.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.before = {}, self.known
        new = set().union(*split) - self.known.keys()
        again = new & self.before.keys()
        self.known.update((w, self.before[w]) for w in again)
        self._learn(new - again)
        first = np.array([self.library.bos_id()] * begin, "<u4").tobytes()
        last = np.array([self.library.eos_id()] * end, "<u4").tobytes()
        return [first + b"".join(map(self.known.__getitem__, words)) + last for words in split]

    def decode(self, ids: bytes | np.ndarray) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def merger(model_file: str) -> PairMerger:
    """One encoder per model and Python worker."""
    return PairMerger(model_file)


def _slices(texts: pa.Array, size: int = 500):
    for at in range(0, len(texts), size):
        yield texts.slice(at, size).to_pylist()


def encode_text(text: Column, model_file: str | None = None, begin: bool = True, end: bool = True) -> Column:
    """Piece ids of a text column (``array<int>``); null and empty texts have only the begin and end ids."""
    model_file = model_file or default_model()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coded = [x for part in _slices(texts) for x in merger(model_file).encode(part, begin, end)]
        ends = np.cumsum([0] + [len(x) // 4 for x in coded])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))

    return encode(text)


def decode_ids(ids: Column, model_file: str | None = None) -> Column:
    """Text of a column of piece ids; null stays null."""
    model_file = model_file or default_model()

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        library = merger(model_file).library
        return pa.array([None if x is None else library.decode(x) for x in rows.to_pylist()], pa.string())

    return decode(ids)


def encoding_digests(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Per document its number of ids and the SHA-256 of the ids and of the text decoded from them.

    Reads ``doc_id`` and ``text`` alone, whatever other columns there are;
    repeated rows give repeated results and an empty table gives none.  The ids
    go from encoder to digest within the Python worker.
    """
    model_file = model_file or default_model()

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digest(rows: pa.Array) -> pa.Array:
        tool, out = merger(model_file), []
        for row in range(len(rows)):
            ids = rows[row].values.to_numpy().astype("<u4")
            text = tool.decode(ids)
            out.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
        n, a, b = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    coded = docs.select("doc_id", digest(encode_text(docs["text"], model_file)).alias("_d"))
    return coded.select("doc_id", "_d.*")
