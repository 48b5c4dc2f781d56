"""Language identification with a string kernel.

Two texts are alike as far as they hold the same character n-grams: for every
n, the n-grams present in both over the geometric mean of those present in
each, averaged over n. Kernel ridge regression learns one score per language,
one against the rest, on a bounded sample of labelled texts, with the kernel
approximated through landmark texts (Nyström). The landmarks' weights add up to
one weight per n-gram and language, so a batch of texts is scored with a single
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.llm.tables import read_table
from snapwright.llm.tokens import text_slices
from snapwright.llm.words import text_bytes

#: Lengths of n-grams, in bytes of lower-case text with all else than letters as one space.
ORDERS = (2, 3, 4)
#: Hash bins for the n-grams of each length.
BINS = 4096
#: Labelled texts to learn from, for each language, about.
TEXTS_PER_LANGUAGE = 600
LANDMARKS = 400
RIDGE = 1e-3
UNDETERMINED = "und"
#: Texts in one matrix.
ROWS = 256


def ngram_presence(texts: pa.Array) -> np.ndarray:
    """A row for each whole text: which bins of each order it has n-grams in."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\P{L}+", " ")
    raw, bounds = text_bytes(letters)
    out = np.zeros((len(texts), len(ORDERS) * BINS), np.uint8)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    for i, n in enumerate(ORDERS):
        if len(raw) < n:
            continue
        code = np.zeros(len(raw) - n + 1, np.uint32)
        for k in range(n):
            code = code * np.uint32(0x01000193) + raw[k : k + len(code)]
        code = (code * np.uint32(0x9E3779B1)) >> np.uint32(20)
        inside = text[: len(code)] == text[n - 1 :]
        out[text[: len(code)][inside], i * BINS + code[inside]] = 1
    return out


def features(presence: np.ndarray) -> np.ndarray:
    """Rows whose products are the kernel."""
    blocks = presence.reshape(len(presence), len(ORDERS), BINS).astype(np.float32)
    norm = np.sqrt(np.maximum(blocks.sum(axis=2, keepdims=True), 1) * len(ORDERS))
    return (blocks / norm).reshape(len(presence), -1)


def _unpacked(bits: np.ndarray) -> np.ndarray:
    return features(np.unpackbits(bits, axis=1))


#: Texts are judged against others with as many binary digits in their number of
#: characters. From this number of digits on they all count as long.
LONG = 8


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def scores(self, presence: np.ndarray) -> np.ndarray:
        return features(presence) @ self.weights


def _presence_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            bits = np.packbits(ngram_presence(part.column("text")), axis=1)
            yield pa.RecordBatch.from_pydict({"lang": part.column("lang"), "bits": [r.tobytes() for r in bits]})


def fit_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn from the texts of ``labelled`` (``doc_id``, ``text``, ``lang``),
    about ``per_language`` of each language, drawn by a hash of the id. Rows
    without text or language are not used. Only n-gram bits of the drawn texts
    come to the driver."""
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    share = usable.groupBy("lang").agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    # The model has weights for every language, so their shares are small; sent around, they leave the texts in place.
    drawn = usable.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("text", "lang")
    rows = drawn.mapInArrow(_presence_rows, "lang string, bits binary").orderBy(F.xxhash64("bits"), "lang").toPandas()
    languages = sorted(rows.lang.unique())
    if not languages:
        return LanguageModel([], np.zeros((len(ORDERS) * BINS, 0), np.float32))
    bits = np.frombuffer(b"".join(rows.bits), np.uint8).reshape(len(rows), -1)
    y = (rows.lang.to_numpy()[:, None] == np.array(languages)[None]).astype(float)
    marks = _unpacked(bits[:landmarks])
    # Features take 32 times the memory of their bits, so only those of the landmarks are held.
    near = np.concatenate([_unpacked(bits[at : at + ROWS]) @ marks.T for at in range(0, len(bits), ROWS)]).astype(float)
    own = (marks @ marks.T).astype(float)
    balance = np.sqrt((y / y.sum(axis=0)).sum(axis=1))[:, None]  # every language counts the same
    system = (near * balance).T @ (near * balance) + RIDGE * own + 1e-8 * np.eye(len(own))
    alpha = np.linalg.solve(system, (near * balance).T @ (y * balance))
    return LanguageModel(languages, (marks.T @ alpha).astype(np.float32))


def _predict(model: LanguageModel, columns: list[str]):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for texts in text_slices(batch, "text"):
                for at in range(0, texts.num_rows, ROWS):
                    part = texts.slice(at, ROWS)
                    known = pc.match_substring_regex(pc.fill_null(part.column("text"), ""), r"\p{L}").to_numpy(zero_copy_only=False)
                    scores = np.zeros((len(known), 1)) if not model.languages else model.scores(ngram_presence(part.column("text")))
                    best = np.where(known & bool(model.languages), scores.argmax(axis=1), len(model.languages))
                    score = np.where(best < len(model.languages), scores.max(axis=1).clip(0, 1), 0.0).astype(float)
                    given = {c: part.column(c) for c in columns}
                    yield pa.RecordBatch.from_pydict(given | {"lang_pred": pa.array(names[best], pa.string()), "score": score})

    return predict


def predict_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (by default ``doc_id``) with
    ``lang_pred`` and ``score`` (0 to 1), from the whole ``text`` alone. Null
    texts and texts without a letter are ``und`` with score 0, as is every text
    if the model has learned no language. An empty table gives no rows."""
    keep = keep or ["doc_id"]
    given = docs.select(*dict.fromkeys([*keep, "text"]))
    kinds = dict(given.dtypes)
    return given.mapInArrow(_predict(model, keep), ", ".join(f"`{c}` {kinds[c]}" for c in keep) + ", lang_pred string, score double")


def held_out() -> F.Column:
    """Whether a document is kept from learning, to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def in_known_language(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of the texts of ``docs`` (``doc_id``, ``text``,
    ``lang``) that are in one of the languages the labelled ones are in.

    A text goes if it scores less than half of what 19 in 20 labelled texts of
    its language and about its length reach that were kept from learning. One
    that scores like long texts of another language than its ``lang`` gets that
    language, and those without a ``lang`` get the one found. Texts stay where no
    labelled ones are there to compare them with. Null texts and texts without a
    letter go; without any labels all others stay. Repeated rows are judged
    alike. An empty table gives no rows."""
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    model = fit_languages(docs.where(~held_out()))
    if not model.languages:
        return lettered.select(keep)
    digits = F.least(F.length(F.bin(F.char_length("text"))), F.lit(LONG))
    known = lettered.where(held_out() & F.col("lang").isin(model.languages)).select("text", "lang", digits.alias("digits"))
    usual = predict_languages(known, model, ["lang", "digits"]).groupBy("lang", "digits").agg(F.percentile_approx("score", 0.05).alias("usual"))
    reached = {(r.lang, r.digits): r.usual for r in usual.collect()}  # at most LONG for each language

    def usual_score(lang: F.Column, digits: F.Column) -> F.Column:
        rows = [F.array(*[F.lit(reached.get((x, n))).cast("double") for n in range(1, LONG + 1)]) for x in model.languages]
        return F.create_map(*[c for pair in zip(map(F.lit, model.languages), rows) for c in pair])[lang][digits - 1]

    found = predict_languages(lettered, model, list(dict.fromkeys([*keep, "doc_id", "text", "lang"])))
    own = F.coalesce("lang", "lang_pred")
    sure = F.col("score") >= usual_score(F.col("lang_pred"), F.lit(LONG))
    return (
        found.where(~F.coalesce(F.col("score") < usual_score(own, digits) / 2, F.lit(False)))
        .withColumn("lang", F.when(sure, F.col("lang_pred")).otherwise(own))
        .select(keep)
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out()))
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
