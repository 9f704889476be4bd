"""Language identification with character language models.

One interpolated Kneser-Ney model of four-character sequences per language,
counted over all labelled texts.  Letters are lower-cased and everything else is
a word border.  Four 16-bit characters make one 64-bit key, so a model is a
sorted array of keys beside its log probabilities, and a text is scored by
binary search.  The language with the lowest cross-entropy per character wins;
a text that even the best model finds far less likely than texts of its own
language is rejected.  What is usual for a language comes from all of its labelled
texts, each half scored by a model of the other halves, since a model knows the
text it was counted from too well.

Every sequence counts, however rare.  If there are more than a worker can hold,
the counts stay in a table.  A probability needs only sequences with the same
character before the last one, so the table is split by that character, and each
block of texts gets the probabilities of the sequences it has.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.blocks import Block, stored_blocks
from clickflow.session import shared_dir

ORDER = 4
DISCOUNT = 0.75
# Sequences of all languages that every worker may hold; more of them stay in a table.
WORKER_GRAMS = 500_000
# Parts of that table, and blocks of texts that are looked up in a part at a time; both bound a task's memory.
PARTS = 256
BLOCKS_AT_ONCE = 32
# A block asks for each sequence once, so larger blocks ask for less in all.
BLOCK_BYTES = 8 << 20
# Share of a language's labelled texts that its range covers before it is widened; the rest may be labelled wrongly.
COVERED = 0.998
SHARPNESS = (1.0, 2.0, 5.0, 10.0, 20.0, 50.0)
UNKNOWN = "und"
# Most characters of a text and of short texts together that are read at once, and sequences of a language counted before they are passed on; both bound a worker's memory.
SLICE = 1 << 18
RUN = 1 << 16
COUNTED = 1 << 18
# Rows whose texts a worker holds as Python strings at once.
ROWS_AT_ONCE = 1000


def _letters() -> np.ndarray:
    """For each character its lower-case letter in 16 bits, or 0 for anything but a letter."""
    table = np.zeros(1 << 16, np.uint16)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    beyond = [0xFFFF if chr(code).isalpha() else 0 for code in range(1 << 16, sys.maxunicode + 1)]  # these letters share one place
    return np.append(table, np.array(beyond, np.uint16))


LETTERS = _letters()


def text_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every character with the three before it, and the number of keys of each text.

    Each text begins at a word border, and runs of other characters count as one border.
    """
    codes = np.frombuffer("".join(f"\0{t}" for t in texts).encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts])
    chars = LETTERS[codes]
    keep = np.ones(len(chars), bool)
    keep[1:] = (chars[1:] != 0) | (chars[:-1] != 0)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    keep[starts] = True
    text_of_end = np.cumsum(keep)[ends - 1]
    chars = chars[keep].astype(np.uint64)
    first = np.concatenate([[0], text_of_end[:-1]])
    keys = chars.copy()
    for back in range(1, ORDER):
        earlier = np.zeros_like(chars)
        earlier[back:] = chars[:-back]
        for k in range(back):  # nothing of the text before
            at = first + k
            earlier[at[at < len(chars)]] = 0
        keys |= earlier << np.uint64(16 * back)
    scored = np.ones(len(keys), bool)
    scored[first] = False  # the border that begins a text is given, not predicted
    return keys[scored], np.diff(np.concatenate([[0], text_of_end])) - 1


def second_halves(sizes: np.ndarray) -> np.ndarray:
    """Marks the keys in the second half of each text, given the number of keys of each."""
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return 2 * place >= np.repeat(sizes, sizes)


def slices(texts: list[str], size: int = SLICE) -> Iterator[tuple[np.ndarray, list[str]]]:
    """All texts in runs of up to ``RUN`` characters, with the position in ``texts`` that each part belongs to.

    A longer text is a run of its own; one of over ``size`` characters is cut into parts of so many, which are read like texts of their own.
    """
    owners, run, total = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text)), size):
            part = text[at:at + size]
            if total + len(part) > min(size, RUN) and run:
                yield np.array(owners), run
                owners, run, total = [], [], 0
            owners.append(i)
            run.append(part)
            total += len(part)
    if run:
        yield np.array(owners), run


def few_rows(batches: Iterator[pa.RecordBatch], size: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of up to ``size``."""
    for batch in batches:
        for at in range(0, len(batch), size):
            yield batch.slice(at, size)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, inverse = np.unique(keys, return_inverse=True)
    return unique, np.bincount(inverse, counts, len(unique)).astype(np.int64)


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[tuple[str, bool], list[tuple[np.ndarray, np.ndarray]]] = {}

    def rows(lang, late):
        keys, counts = _summed(*map(np.concatenate, zip(*found.pop((lang, late)))))
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys), pa.string()), pa.array([late] * len(keys), pa.bool_()), pa.array(keys.view(np.int64)), pa.array(counts)],
            ["lang", "late", "gram", "n"])

    for batch in few_rows(batches):
        langs = np.array(batch["lang"].to_pylist(), object)
        for lang in dict.fromkeys(langs):
            texts = batch["text"].filter(pa.array(langs == lang)).to_pylist()
            for _, part in slices(texts):
                keys, sizes = text_keys(part)
                second = second_halves(sizes)
                for late in (False, True):
                    found.setdefault((lang, late), []).append(np.unique(keys[second == late], return_counts=True))
            for half in ((lang, False), (lang, True)):
                if sum(len(k) for k, _ in found.get(half, [])) > 2 * COUNTED:
                    found[half] = [_summed(*map(np.concatenate, zip(*found[half])))]
                    if len(found[half][0][0]) > COUNTED:
                        yield rows(*half)
    for half in list(found):
        yield rows(*half)


def _share(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values at the wanted keys of a sorted array, 0 where a key is missing."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


class KneserNey:
    """Interpolated Kneser-Ney probabilities from the counts of the longest sequences.

    ``single`` has the counts of single characters if ``grams`` is a part of all sequences.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, single: tuple[np.ndarray, np.ndarray] | None = None):
        self.orders = []
        for order in range(ORDER, 0, -1):
            if order == 1 and single:
                grams, counts = single
            context, n = np.unique(grams >> np.uint64(16), return_inverse=True)
            total = np.bincount(n, counts)
            self.orders.append((grams, np.maximum(counts - DISCOUNT, 0) / total[n], context, DISCOUNT * np.bincount(n) / total))
            # A shorter sequence counts once for each character seen before it.
            shorter = grams & np.uint64((1 << 16 * (order - 1)) - 1)
            grams, counts = np.unique(shorter, return_counts=True)

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        p = np.full(len(grams), 1.0 / (1 << 16))
        for order, (seen, share, contexts, rest) in zip(range(1, ORDER + 1), reversed(self.orders)):
            own = grams & np.uint64((1 << 16 * order) - 1)
            weight = _share(contexts, rest, own >> np.uint64(16))
            p = np.where(weight > 0, _share(seen, share, own) + weight * p, p)
        return np.log(p)


FITS = ["k", "own", "weight", *(f"loss{i}" for i in range(len(SHARPNESS)))]
FITS_SCHEMA = "k bigint, " + ", ".join(f"{name} double" for name in FITS[1:])
FOUND = T.StructType().add("lang_pred", "string").add("score", "double").add("rejected", "boolean")


@dataclass
class LanguageModel:
    """Models of all languages over one sorted array of known sequences."""

    langs: list[str]
    models: list[KneserNey]
    grams: np.ndarray
    logs: np.ndarray
    usual: np.ndarray | None = None  # per language: median cross-entropy
    reach: np.ndarray | None = None  # and how far above it a text may lie
    sharpness: float = 1.0

    @staticmethod
    def of(langs: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> LanguageModel:
        """Models from the counts of each language, the sequences in order."""
        models = [KneserNey(gram[own], n[own]) for own in (np.flatnonzero((lang == name) & (n > 0)) for name in langs)]
        grams = np.unique(gram)
        return LanguageModel(langs, models, grams, np.stack([m.log_probability(grams) for m in models], 1).astype(np.float32))

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.grams, keys), len(self.grams) - 1)
        logs = self.logs[at]
        unseen = np.flatnonzero(self.grams[at] != keys)
        if len(unseen):
            new, back = np.unique(keys[unseen], return_inverse=True)
            logs[unseen] = np.stack([m.log_probability(new) for m in self.models], 1)[back]
        return logs

    def entropies(self, texts: list[str | None], late: LanguageModel | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each model, and the number of characters scored.

        With ``late``, that model scores the first half of each text and this one the second.
        """
        texts = [t or "" for t in texts]
        sums, sizes = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts), np.int64)
        for owners, part in slices(texts):
            keys, n = text_keys(part)
            if late is None:
                logs = self.log_probabilities(keys)
            else:
                second = second_halves(n)
                logs = np.empty((len(keys), len(self.langs)), np.float32)
                logs[second], logs[~second] = self.log_probabilities(keys[second]), late.log_probabilities(keys[~second])
            upto = np.concatenate([np.zeros((1, len(self.langs))), np.cumsum(logs, 0, dtype=np.float64)])
            ends = np.cumsum(n)
            np.add.at(sums, owners, upto[ends] - upto[ends - n])
            np.add.at(sizes, owners, n)
        return -sums / np.maximum(sizes, 1)[:, None], sizes

    def fits(self, late: LanguageModel, rows: pa.RecordBatch) -> pa.RecordBatch:
        """``FITS`` of labelled texts (``text, lang``), by this model of the first halves and that of the second."""
        h, n = self.entropies(rows["text"].to_pylist(), late)
        true, each = np.array([self.langs.index(x) if x in self.langs else -1 for x in rows["lang"].to_pylist()], np.int64), np.arange(len(h))
        losses = [-np.log(np.maximum(self.posterior(h, s)[each, true], 1e-6)) for s in SHARPNESS]
        columns = [true, h[each, true], np.minimum(1, np.sqrt(n / 200)), *losses]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], FITS).filter(pa.array((n > 0) & (true >= 0)))

    def found(self, texts: pa.Array) -> pa.Array:
        """``FOUND`` of each text."""
        found = [x for at in range(0, len(texts), ROWS_AT_ONCE) for x in self.predict(texts.slice(at, ROWS_AT_ONCE).to_pylist())]
        lang, score, rejected = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
                                          ["lang_pred", "score", "rejected"])

    @staticmethod
    def posterior(h: np.ndarray, sharpness: float) -> np.ndarray:
        p = np.exp(-sharpness * (h - h.min(1, keepdims=True)))
        return p / p.sum(1, keepdims=True)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, score and rejection of each text."""
        h, n = self.entropies(texts)
        best, p, out = h.argmin(1), self.posterior(h, self.sharpness), []
        for i, text in enumerate(texts):
            if n[i] < 3 and not any(c.isalpha() for c in text or ""):
                out.append((UNKNOWN, 0.0, True))
                continue
            k = best[i]
            far = (h[i, k] - self.usual[k]) * min(1.0, (n[i] / 200) ** 0.5) > self.reach[k]
            out.append((self.langs[k], float(p[i, k]), bool(far)))
        return out


def calibration(fits: DataFrame, n_langs: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The usual range per language, and the sharpness that makes scores match how often they are right."""
    scored = fits.checkpoint()
    usual = scored.groupBy("k").agg(F.percentile_approx("own", 0.5).alias("usual"))
    above = (F.col("own") - F.col("usual")) * F.col("weight")
    ranges = scored.join(F.broadcast(usual), "k").groupBy("k", "usual").agg(F.percentile_approx(above, COVERED).alias("above")).collect()
    middle, reach = np.zeros(n_langs), np.zeros(n_langs)
    for r in ranges:
        middle[r.k], reach[r.k] = r.usual, 0.5 + 2 * max(r.above, 0.0)
    losses = scored.agg(*[F.avg(name) for name in FITS[3:]]).first()
    return middle, reach, SHARPNESS[int(np.argmin(losses))]


def block_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all texts in order, and the part of the table that each belongs to."""
    found = [np.unique(text_keys(run)[0]) for _, run in slices(texts)]
    keys = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
    return keys, (keys >> np.uint64(16)) % np.uint64(PARTS)


def by_blocks(docs: DataFrame, counts: DataFrame, langs: list[str], kinds: list[str],
              use: Callable[..., pa.RecordBatch], schema: str | T.StructType) -> DataFrame:
    """What ``use`` makes of the rows of each block of ``docs`` and of its models, one for each column of ``counts`` in ``kinds``.

    A block's models know exactly the sequences in its texts.
    """
    single = {}
    for kind in kinds:
        pairs = counts.where(F.col(kind) > 0).select("lang", F.col("gram").bitwiseAND(0xFFFFFFFF).alias("pair")).distinct()
        ends = pairs.groupBy("lang", F.col("pair").bitwiseAND(0xFFFF).alias("char")).count().orderBy("char").toArrow()
        lang = np.array(ends["lang"].to_pylist(), object)
        single |= {(kind, name): (ends["char"].to_numpy()[lang == name].astype(np.uint64), ends["count"].to_numpy()[lang == name]) for name in langs}
    blocks, _ = stored_blocks(docs, "language-texts", BLOCK_BYTES)
    turns = 1 + blocks.select("block").count() // BLOCKS_AT_ONCE

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, docs in zip(batch["block"].to_pylist(), batch["docs"]):
                keys, part = block_keys(Block.read(docs.as_py()).rows["text"].to_pylist())
                parts = np.unique(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(parts), pa.int64()), pa.array(parts.astype(np.int64)), pa.array([keys[part == p].tobytes() for p in parts], pa.binary())],
                    ["block", "part", "keys"])

    def look_up(wanted: pa.Table, known: pa.Table) -> pa.Table:
        logs = []
        if len(wanted):
            lang, gram = np.array(known["lang"].to_pylist(), object), known["gram"].to_numpy().view(np.uint64)
            order = np.argsort(gram)
            lang, gram, models = lang[order], gram[order], []
            for kind in kinds:
                n = known[kind].to_numpy()[order]
                for name in langs:
                    own = (lang == name) & (n > 0)
                    models.append(KneserNey(gram[own], n[own], single[kind, name]))
            for keys in wanted["keys"]:
                keys = np.frombuffer(keys.as_py(), np.uint64)
                logs.append(np.stack([m.log_probability(keys) for m in models], 1).astype(np.float32).tobytes())
        return pa.table({"block": wanted["block"], "part": wanted["part"], "logs": pa.array(logs, pa.binary())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, parts in zip(batch["docs"], batch["parts"]):
                rows = Block.read(docs.as_py()).rows
                keys, part = block_keys(rows["text"].to_pylist())
                logs = np.zeros((len(keys), len(kinds) * len(langs)), np.float32)
                for p in parts.as_py() or []:
                    logs[part == p["part"]] = np.frombuffer(p["logs"], np.float32).reshape(-1, logs.shape[1])
                yield use(rows, *[LanguageModel(langs, [], keys, own) for own in np.split(logs, len(kinds), 1)])

    turn = F.pmod(F.xxhash64("block"), F.lit(turns))
    wanted = blocks.mapInArrow(send, "block bigint, part bigint, keys binary").withColumn("turn", turn)
    known = counts.withColumns({
        "part": F.shiftrightunsigned("gram", 16).bitwiseAND(PARTS - 1),
        "turn": F.explode(F.sequence(F.lit(0), F.lit(turns - 1)).cast("array<bigint>"))})
    found = wanted.groupBy("part", "turn").cogroup(known.groupBy("part", "turn")).applyInArrow(look_up, "block bigint, part bigint, logs binary")
    found = found.groupBy("block").agg(F.collect_list(F.struct("part", "logs")).alias("parts"))
    return blocks.join(found, "block", "left").select("docs", "parts").mapInArrow(read, schema)


def recognised(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``_found``, the ``lang_pred, score, rejected`` of each ``text``.

    Learns from every row of ``labelled`` with a text and a language.  Null texts
    and texts without letters are ``und`` with score 0, as is every text if
    nothing was learned.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    shared_dir(docs.sparkSession)
    counts = rows.mapInArrow(_count_keys, "lang string, late boolean, gram bigint, n bigint").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("late")).withColumn("early", F.col("n") - F.col("late")).checkpoint()
    n_grams = counts.count()
    if not n_grams:
        nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
        return docs.withColumn("_found", nothing)
    if n_grams > WORKER_GRAMS:
        langs = sorted(r.lang for r in counts.select("lang").distinct().collect())
        fits = by_blocks(rows, counts, langs, ["early", "late"], lambda rows, early, late: early.fits(late, rows), FITS_SCHEMA)
        usual, reach, sharpness = calibration(fits, len(langs))

        def find(rows: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
            model.usual, model.reach, model.sharpness = usual, reach, sharpness
            return pa.RecordBatch.from_arrays([*rows.columns, model.found(rows["text"])], [*rows.schema.names, "_found"])

        return by_blocks(docs, counts, langs, ["n"], find, T.StructType([*docs.schema.fields, T.StructField("_found", FOUND)]))

    table = counts.toArrow()
    lang, gram = np.array(table["lang"].to_pylist()), table["gram"].to_numpy().view(np.uint64)
    order = np.argsort(gram)
    lang, gram = lang[order], gram[order]
    langs = sorted(set(lang))
    model, early, late = (LanguageModel.of(langs, lang, gram, table[kind].to_numpy()[order]) for kind in ("n", "early", "late"))
    fits = rows.mapInArrow(lambda batches: (early.fits(late, batch) for batch in few_rows(batches)), FITS_SCHEMA)
    model.usual, model.reach, model.sharpness = calibration(fits, len(langs))

    @F.arrow_udf(FOUND)
    def detect(texts: pa.Array) -> pa.Array:
        return model.found(texts)

    return docs.withColumn("_found", detect("text"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Marks the fifth of all documents that is never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def identified_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, rejected`` of each row of ``docs`` (``doc_id, text, lang``).

    Learns from the labelled documents that are not held out; labels, ids and
    other columns play no part in a prediction.
    """
    return recognised(docs.select("doc_id", "text"), docs.where(~held_out())).select(
        "doc_id", held_out().alias("held_out"), "_found.*")


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is recognised, with their columns as they were."""
    return recognised(docs, docs.where(~held_out())).where("not _found.rejected").select(docs.columns)
