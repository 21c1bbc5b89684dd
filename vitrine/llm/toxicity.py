"""Toxicity scores from boosted trees over a few dense text features.

The lexicon starts from common insults and learns further word stems from labelled
documents; other labelled documents then train the trees, and a third part
calibrates their output, so no part judges its own evidence.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import packed, read_table, staged, unpacked

#: Common insults in English, German, French and Spanish.
INSULTS = """
asshole bastard bitch clown creep cretin disgusting dumb fool freak garbage hate idiot imbecile jerk loser moron
pathetic pig scum shut stupid trash ugly vermin worthless
arschloch blöd dreck dumm hässlich idiotisch schwein trottel versager widerlich
abruti connard crétin débile dégoûtant imbécile minable ordure pourri salaud stupide
asqueroso basura cabrón estúpido gilipollas idiota imbécil inútil patético perdedor tonto
""".split()
#: Second-person pronouns of the same languages.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine euch ihr tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())
#: Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
EDGES = ".,;:!?\"'()[]{}<>|*_-–—…«»“”"
#: A match begins with a run of letters, and each run is read once, so that long unbroken strings take no longer than others.
DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++[\d@$!*]++[^\W\d_]+")
#: Lengths of the word beginnings that the lexicon may hold besides whole words.
STEMS = (4, 5, 6)
#: Likelihood ratio that a stem must reach to count as evidence, and how near a pronoun counts as close.
EVIDENCE, NEAR = 18.0, 5


def _in_lexicon(word: str, lexicon: frozenset[str]) -> bool:
    return word in lexicon or any(word[:n] in lexicon for n in STEMS)


def text_features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """Densities and rates of one text; all zero for a text without words."""
    text = text or ""
    words = [w.strip(EDGES) for w in text.lower().split()]
    if not words:
        return [0.0] * 10
    hits = [k for k, w in enumerate(words) if w in lexicon or w[:4] in lexicon or w[:5] in lexicon or w[:6] in lexicon]
    disguised = DISGUISED.findall(text.lower())
    unmasked = sum(_in_lexicon(w.translate(DISGUISES), lexicon) for w in disguised)
    close = sum(not SECOND_PERSON.isdisjoint(words[max(0, k - NEAR):k + NEAR + 1]) for k in hits)
    size, count = len(text), len(words)
    return [
        len(hits) / count, math.log1p(len(hits) + unmasked), close / count, math.log1p(close),
        len(re.findall(r"[A-ZÀ-ÖØ-Þ]", text)) / size, len(re.findall(r"\b[A-ZÀ-ÖØ-Þ]{3,}\b", text)) / count,
        len(re.findall(r"[.,;:!?…]", text)) / size, text.count("!") / count, len(disguised) / count, math.log1p(count)]


def _features(text: Column, lexicon: frozenset[str]) -> Column:
    @F.pandas_udf("array<double>")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, lexicon) for t in texts], dtype=object)
    return array_to_vector(of_batch(text))


def _sketch(text: Column) -> Column:
    """The least hash of the text's five-word shingles, shared by most near copies."""
    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        least = []
        for t in texts:
            words = (t or "").lower().encode().split()
            least.append(min((xxhash.xxh64_intdigest(b" ".join(g)) for g in zip(*(words[k:] for k in range(5)))), default=xxhash.xxh64_intdigest(b" ".join(words))))
        return pd.Series(np.array(least, np.uint64).view(np.int64))
    return of_batch(text)


def learn_lexicon(labelled: DataFrame) -> frozenset[str]:
    """Words and word stems that occur in far more toxic texts than chance allows, with the common insults.

    ``labelled`` has ``text`` and ``toxic`` and must be a bounded sample. Near copies count as one text.
    """
    @F.pandas_udf("array<string>")
    def stems(texts: pd.Series) -> pd.Series:
        words = ({w.strip(EDGES) for w in (t or "").lower().split()} for t in texts)
        return pd.Series([list({w[:n] for w in ws for n in (*STEMS, None) if len(w) >= (n or 3)}) for ws in words])

    texts = staged(labelled.withColumn("sketch", _sketch(F.col("text"))).dropDuplicates(["sketch"]).select("text", "toxic"), "lexicon-texts")
    total = texts.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not total.n or total.toxic in (0, total.n):
        return frozenset(INSULTS)
    rate = total.toxic / total.n
    log_share = lambda part, whole, p: F.when(part > 0, part * F.log(part / whole / p)).otherwise(0.0)
    ratio = 2 * (log_share(F.col("toxic"), F.col("n"), rate) + log_share(F.col("n") - F.col("toxic"), F.col("n"), 1 - rate))
    telling = (texts.select(F.explode(stems("text")).alias("stem"), "toxic").groupBy("stem")
               .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).where((ratio >= EVIDENCE) & (F.col("toxic") > 0.7 * F.col("n"))))
    return frozenset(INSULTS) | {r.stem for r in telling.select("stem").collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Add ``score``, the calibrated chance that a text is toxic, to every row.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; nulls are ignored). At most about
    ``sample_rows`` of them, chosen by a hash of the id, fit the model; every text is
    scored. Empty and null texts are scored like any other. If the labelled texts
    are not of both kinds, all scores are their toxic share, 0 without labels. An input
    column named ``score`` is replaced.
    """
    usable = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    share = min(1.0, sample_rows / max(usable.count(), 1))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(100))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select(
        F.col("doc_id").alias("label_id"), F.col("toxic").cast("int").alias("toxic"), part.alias("part"))
    # The sample's size is bounded by sample_rows.
    fit = staged(docs.select(F.col(id_col).alias("label_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "label_id"), "labelled-texts")

    rows = packed(docs, text=F.col(text_col))
    lexicon = learn_lexicon(fit.where("part < 40").select("text", "toxic"))
    known = staged(fit.where("part >= 40").select(F.col("toxic").cast("double").alias("toxic"), "part", _features(F.col("text"), lexicon).alias("features")), "features")
    trees, check = known.where("part < 75"), known.where("part >= 75")
    kinds = trees.agg(F.count_distinct("toxic").alias("kinds"), F.avg("toxic").alias("share")).first()
    if kinds.kinds < 2 or check.isEmpty():
        return unpacked(rows.withColumn("score", F.lit(float(kinds.share or 0))), "score")
    model = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=4, stepSize=0.3, minInstancesPerNode=4, seed=7).fit(trees)
    chance = vector_to_array("probability")[1]
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="chance", predictionCol="calibrated").fit(model.transform(check).withColumn("chance", chance))
    scored = calibration.transform(model.transform(rows.withColumn("features", _features(F.col("text"), lexicon))).withColumn("chance", chance))
    # A hundredth of the uncalibrated chance orders texts within one calibrated step.
    return unpacked(scored.withColumn("score", 0.99 * F.col("calibrated") + 0.01 * F.col("chance")), "score")


def _held_out(doc_id: Column) -> Column:
    """A third of the documents, never learned from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from the labels of two thirds of the ids; 0.7 and above counts as toxic."""
    labels = read_table(spark, tables_dir, "labels").where(~_held_out(F.col("doc_id")))
    scored = score_toxicity(read_table(spark, tables_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
