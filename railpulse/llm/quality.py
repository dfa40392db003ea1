"""Quality scores from overlapping rules of thumb, without labels.

Each rule votes good, poor or nothing on a document. Expectation-maximisation finds how often
each rule is right from how the rules agree over the whole corpus. The resulting likelihoods
train a linear scorer on hashed features of a sample, which then scores every document.
"""

from __future__ import annotations

from math import exp, log

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.session import scratch_path

TRAINING_DOCS = 20_000
FEATURES = 1 << 12
FALSE_ALARMS = 0.005  # most that a rule may vote poor on good documents
# Shares of a document's characters or words: poor beyond the first limit, good within the second.
RULES = {
    "symbols": (0.04, 0.015),
    "capitals": (0.3, 0.1),
    "repetition": (0.7, 0.5),
    "separators": (0.1, 0.01),
    "word_length": (0.6, 0.4),
}


def measures(docs: DataFrame) -> DataFrame:
    """(doc_id, shapes, one column per rule): what the rules and the scorer look at.

    ``shapes`` are the distinct words with runs of capitals, small letters and digits cut to one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"\s+")
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"\p{Ll}+", "a"), r"\p{Lu}+", "A"), r"\p{N}+", "0")
    return docs.select(
        "doc_id",
        F.length(text).alias("n_chars"),
        F.array_distinct(F.split(shape, r"\s+")).alias("shapes"),
        (F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s.,;:'\"()-]+", "")) / length).alias("symbols"),
        (F.length(F.regexp_replace(text, r"\P{Lu}+", "")) / length).alias("capitals"),
        (1 - F.size(F.array_distinct(words)) / F.size(words)).alias("repetition"),
        ((F.size(F.split(text, r"[|\t]")) - 1) / F.size(words)).alias("separators"),
        F.least(length / F.size(words) / 20, F.lit(1.0)).alias("word_length"),
    )


def votes() -> Column:
    """One letter a rule: g for good, p for poor, - for no vote."""
    return F.concat(
        *(F.when(F.col(rule) > poor, "p").when(F.col(rule) <= good, "g").otherwise("-") for rule, (poor, good) in RULES.items())
    )


def agree(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Likelihood that a document is good for each pattern of votes, given how often each occurs.

    Rules look for different faults, so a poor document may have one vote against it and all
    others for it. The bound on false alarms settles which of the two classes is the good one.
    """
    rules = range(len(next(iter(patterns), "")))
    good, right = 0.7, {(k, vote): 1 - FALSE_ALARMS if vote == "g" else 0.5 for k in rules for vote in "gp"}
    likely: dict[str, float] = {}
    for _ in range(rounds):
        for pattern in patterns:
            odds = log(good / (1 - good))
            for k, vote in enumerate(pattern):
                if vote != "-":
                    own, other = right[k, vote], 1 - right[k, "p" if vote == "g" else "g"]
                    odds += log(own / other) * (1 if vote == "g" else -1)
            likely[pattern] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
        total = sum(patterns.values())
        good = min(0.99, max(0.01, sum(n * likely[p] for p, n in patterns.items()) / max(total, 1)))
        for k in rules:
            for vote in "gp":
                # Of the documents in the vote's own class with a vote, how many got this one.
                own = {p: n * (likely[p] if vote == "g" else 1 - likely[p]) for p, n in patterns.items() if p[k] != "-"}
                hits = sum(n for p, n in own.items() if p[k] == vote)
                # A rule may miss most kinds of poor documents, but hardly ever blames a good one.
                least = 1 - FALSE_ALARMS if vote == "g" else 0.01
                right[k, vote] = min(0.999, max(least, (hits + 0.8) / (sum(own.values()) + 1)))
    return likely


def _tokens() -> Column:
    levels = [F.concat(F.lit(f"{rule}:"), F.floor(F.col(rule) * 20).cast("string")) for rule in RULES]
    return F.concat("shapes", F.array(*levels))


def train(measured: DataFrame, likely: DataFrame, total: int) -> Model:
    """The linear scorer, from about ``TRAINING_DOCS`` documents chosen by a hash of their id."""
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1_000_000 * TRAINING_DOCS // max(total, 1))
    hashed = HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES, binary=True)
    rows = hashed.transform(measured.where(chosen).withColumn("tokens", _tokens())).join(F.broadcast(likely), "votes")
    both = rows.select("features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("likely").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("likely")).alias("weight")),
    )).alias("as")).select("features", "as.label", "as.weight")
    return LogisticRegression(weightCol="weight", regParam=0.01, maxIter=30).fit(both.coalesce(4))


def score_quality(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, votes, likely_good, quality, keep) for each row of ``docs`` (doc_id, text).

    ``likely_good`` is what the rules' votes say, ``quality`` the trained score, both from 0 to 1;
    ``keep`` is true from 0.5 on. A text that is NULL or empty has quality 0. Repeated rows get
    equal scores; no rows give no rows.
    """
    path = scratch_path(spark, "quality")
    measures(docs).withColumn("votes", votes()).write.parquet(path)
    measured = spark.read.parquet(path)
    counts = {r["votes"]: r["count"] for r in measured.where("n_chars > 0").groupBy("votes").count().collect()}
    likely = spark.createDataFrame(list(agree(counts).items()) if counts else [], "votes string, likely double")
    empty = F.col("n_chars") == 0
    rows = measured.join(F.broadcast(likely), "votes", "left").withColumn("likely_good", F.when(empty, 0.0).otherwise(F.col("likely")))
    if counts:
        model = train(measured.where(~empty), likely, sum(counts.values()))
        hashed = HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES, binary=True)
        rows = model.transform(hashed.transform(rows.withColumn("tokens", _tokens())))
        rows = rows.withColumn("quality", F.when(empty, 0.0).otherwise(F.get(vector_to_array("probability"), F.lit(1))))
    else:
        rows = rows.withColumn("quality", F.lit(0.0))
    return rows.select("doc_id", "votes", "likely_good", "quality", (F.col("quality") >= 0.5).alias("keep"))
