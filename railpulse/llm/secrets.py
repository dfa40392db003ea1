"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

A candidate is any value assigned after a credential word (``password=...``), whatever its length
and characters, what follows a known key prefix such as ``AKIA``, or else a run of 16 or more
letters, digits and ``_+/-`` with a digit in it. The forest judges its length, changes between kinds
of characters, variety, how much of it is made of the corpus's own words, whether it is part of a
path, and the words next to it. All of it runs on built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.session import scratch_path

PASSWORD = r"(?i:passw(?:or)?d|passphrase|pwd)"
CREDENTIAL_WORD = rf"(?:{PASSWORD}|(?i:secret|token|key(?!word|board)|auth(?!or)|authori[sz]ation|bearer|credential))"
# A credential word, the rest of its name (as in token_2 or keyValue) and a sign of assignment.
ASSIGNED = rf"{CREDENTIAL_WORD}s?(?:[A-Z0-9_-][A-Za-z0-9_-]{{0,30}})?\\?[\"']?\]?\s{{0,4}}(?:[:=]|:=|==|=>)\s{{0,4}}"
BARE = r"[^\s\"'\\:=>]\S*(?<![.,;:)\]}>\"'])"
VALUES = "|".join([  # in double, single and escaped quotes, and without
    rf"(?<={ASSIGNED}\")[^\"\\\r\n]*+(?:\\[^\r\n][^\"\\\r\n]*+){{0,100}}+(?<!\")(?=\")",
    rf"(?<={ASSIGNED}')[^'\\\r\n]*+(?:\\[^\r\n][^'\\\r\n]*+){{0,100}}+(?<!')(?=')",
    rf"(?<={ASSIGNED}\\\")[^\"\\\r\n]++(?=\\\")",
    rf"(?<={ASSIGNED})(?!(?i:bearer|basic)\s){BARE}",
])
# The short looks back come first, as the long ones take time.
VALUE = rf"(?<=[\s:=>\"'])(?:(?<=[:=>]\s{{0,4}}\\?[\"']?)(?:{VALUES})|(?<=[rRcC]\s)(?<=(?i:authorization:\s{{0,4}}(?:bearer|basic)|bearer)\s){BARE})"
PREFIX = r"(?:A[KS]IA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abeprs]-|[spr]k_(?:live|test)_|sk-|npm_|hf_|eyJ)"
KNOWN_KEY = rf"(?<![A-Za-z0-9_+/-]){PREFIX}[A-Za-z0-9_+/.-]{{11,}}[A-Za-z0-9_+/-]={{0,2}}"
RUN = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+={0,2}"
CANDIDATE = "|".join([VALUE, KNOWN_KEY, RUN])
MARK = "\x01"
MASK = "[secret]"
DISTINCTIVE = 6  # characters from which a secret is masked wherever its document has it
KNOWN_WORD_SHARE = 0.001  # of the corpus's distinct texts that make a run of letters in them a word
CREDENTIAL = rf"(?:{ASSIGNED}|{CREDENTIAL_WORD}\s*)\\?[\"']?$"
REFERENCE = r"(?i)(commit|revision|checksum|digest|order|ticket|file|version|uuid|build|page)[\"']?\s*[:=#]?\s*[\"']?$"
COMMON_WORDS = "annual archive final number page report required station string value".split()
FEATURES = ["length", "changes", "variety", "upper", "digits", "covered", "slashes", "joints", "in_path", "credential", "reference", "assigned", "password", "known_key"]


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, at, before, candidate, after): every candidate with up to 40 characters around it."""
    marked = F.regexp_replace(F.translate("text", MARK, "\n"), CANDIDATE, f"{MARK}$0{MARK}")
    parts = docs.where(F.col("text").rlike(CANDIDATE)).select("doc_id", F.split(marked, MARK).alias("parts"))
    return parts.select("doc_id", "parts", F.explode(F.expr("sequence(1, size(parts) - 2, 2)")).alias("at")).select(
        "doc_id",
        "at",
        # The name that a value is assigned to may be a candidate itself.
        F.right(F.concat(F.coalesce(F.get("parts", F.col("at") - 2), F.lit("")), F.get("parts", F.col("at") - 1)), F.lit(40)).alias("before"),
        F.get("parts", F.col("at")).alias("candidate"),
        F.left(F.get("parts", F.col("at") + 1), F.lit(40)).alias("after"),
    )


def corpus_words(docs: DataFrame) -> DataFrame:
    """(word, texts): in how many distinct texts a run of 4 to 20 letters occurs, in lower case.

    Candidates are left out, so that no secret makes itself a word. The empty word is in every text.
    """
    plain = F.lower(F.regexp_replace("text", CANDIDATE, " "))
    words = F.filter(F.array_distinct(F.split(plain, r"[^\p{L}]+")), lambda w: F.length(w).between(4, 20))
    texts = docs.where("text IS NOT NULL").groupBy(F.xxhash64("text").alias("content"), F.length("text").alias("size"))
    return (
        texts.agg(F.first(F.array_append(words, F.lit(""))).alias("words"))
        .select(F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("texts"))
    )


def with_features(found: DataFrame, known: DataFrame) -> DataFrame:
    """Adds ``FEATURES`` to findings (doc_id, at, before, candidate, after)."""
    pieces = (
        found.select("candidate")
        .distinct()
        .select("candidate", F.explode(F.split(F.lower("candidate"), "[^a-z]+")).alias("word"))
    )
    covered = pieces.join(known, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("letters"))
    text = F.col("candidate")
    kinds = reduce(lambda t, k: F.regexp_replace(t, *k), [("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")], text)

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")) / F.length(text)

    return found.join(covered, "candidate", "left").select(
        *found.columns,
        F.length(text).cast("double").alias("length"),
        (F.length(kinds) / F.length(text)).alias("changes"),
        (F.size(F.array_distinct(F.split(text, ""))) / F.length(text)).alias("variety"),
        share("[^A-Z]").alias("upper"),
        share("[^0-9]").alias("digits"),
        (F.coalesce("letters", F.lit(0)) / F.length(text)).alias("covered"),
        share("[^/]").alias("slashes"),
        share("[^_-]").alias("joints"),
        (F.col("before").rlike(r"[/.:\\]$") | F.col("after").rlike(r"^[.][a-z]")).cast("double").alias("in_path"),
        F.col("before").rlike(CREDENTIAL).cast("double").alias("credential"),
        F.col("before").rlike(REFERENCE).cast("double").alias("reference"),
        F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double").alias("assigned"),
        F.col("before").rlike(rf"{PASSWORD}[^\s:=]*\s*[:=>]+\s*\\?[\"']?$").cast("double").alias("password"),
        text.rlike(f"^{PREFIX}").cast("double").alias("known_key"),
    )


def sample_findings(spark: SparkSession, rows: int = 8000) -> DataFrame:
    """Labelled findings to start with: generated credentials and harmless lookalikes.

    Columns are those of ``candidates`` and ``secret`` (1 or 0). Replace or extend them by reviewed
    findings of your own corpus.
    """
    number = F.col("id")
    digest = F.sha2(number.cast("string"), 256)
    capitals = F.translate(F.upper(F.substring(digest, 1, 20)), "01", "XQ")
    mixed = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    numeral = F.translate(digest, "abcdef", "172839")
    day = F.date_format(F.date_add(F.lit("2015-01-01").cast("date"), (number % 3000).cast("int")), "yyyyMMdd")
    letters = F.translate(digest, "0123456789", "ghkmqrtvxz")
    some = (number % 9 + 4).cast("int")
    name = F.initcap(F.left(letters, some))
    word = F.element_at(F.array(*map(F.lit, COMMON_WORDS)), (number % len(COMMON_WORDS) + 1).cast("int"))
    uuid = F.regexp_replace(F.substring(digest, 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    cases = [  # before, candidate, after, secret
        ("seen near the ", F.concat(F.lit("AKIA"), F.substring(capitals, 1, 16)), " in text", 1),
        ("the token = \"", F.substring(digest, 1, 40), "\" was", 1),
        ("with password=", F.substring(digest, 1, 18), " and", 1),
        ("set secret: ", F.substring(mixed, 1, 40), " then", 1),
        ("as api_key='", F.substring(mixed, 1, 24), "' so", 1),
        ("fixed by commit ", F.substring(digest, 1, 40), " and", 0),
        ("the uuid ", uuid, " of", 0),
        ("see https:", F.concat(F.lit("//www/archive/report/"), day, F.lit("/page")), ".html", 0),
        ("open file ", F.concat(F.lit("annual_report_"), day, F.lit("_final")), ".txt for", 0),
        ("known as ", F.concat(F.lit("station-number-"), number.cast("string")), " there", 0),
        ("or call ", F.substring(numeral, 1, 16), " at", 0),
        ("paid with ", F.substring(numeral, 1, 19), ".", 0),
        ("seen near the ", F.concat(F.lit("AKIA"), F.translate(F.substring(capitals, 1, 16), "23456789", "GHJKLMNP")), " in text", 1),
        ("with password=", F.concat(F.initcap(F.left(letters, some)), F.substring(numeral, 1, 1), F.lit("&"), F.substring(digest, 9, 2)), " and", 1),
        ("with password: ", F.left(letters, some), " and", 1),
        ("with password=", F.concat(F.left(letters, some), F.substring(numeral, 1, 1)), " and", 1),
        ("the token: ", F.left(digest, some + 4), " was", 1),
        ("with pwd='", F.substring(mixed, 1, 8), "' and", 1),
        ("as api_key=", F.substring(letters, 1, 32), " so", 1),
        ("the secret = \"", F.translate(F.substring(mixed, 1, 24), "0123456789+/", "ghkmqrtvxzAB"), "\" was", 1),
        ("the password: ", word, " for", 0),
        ("the key: ", word, " of", 0),
        ("the token = ", F.concat(word, F.lit("_"), word), " of", 0),
        ("the key: ", name, " of", 0),
        ("the secret: \"", F.concat_ws(" ", word, F.lit("of the"), word, F.lit("page")), "\" as", 0),
        ("the key = ", F.substring(numeral, 1, 2), " of", 0),
    ]
    kind = number % len(cases)

    def pick(i: int) -> Column:
        values = [c[i] if isinstance(c[i], Column) else F.lit(c[i]) for c in cases]
        return F.element_at(F.array(*values), (kind + 1).cast("int"))

    return spark.range(0, rows, 1, 1).select(
        number.alias("doc_id"), F.lit(1).alias("at"), pick(0).alias("before"), pick(1).alias("candidate"),
        pick(2).alias("after"), pick(3).alias("secret"),
    )


def train(labelled: DataFrame, known: DataFrame) -> Model:
    """A forest that tells secrets from lookalikes, from findings with a ``secret`` column."""
    forest = RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=20, maxDepth=6, seed=11)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(
        with_features(labelled, known).coalesce(1)
    )


def find_secrets(spark: SparkSession, docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """(doc_id, at, candidate, likelihood, secret) for every candidate in ``docs`` (doc_id, text).

    ``at`` numbers a document's candidates 1, 3, 5 and so on in order. NULL and empty texts have none; repeated
    rows repeat their findings; other columns are ignored.
    """
    path = scratch_path(spark, "secrets")
    corpus_words(docs).write.parquet(f"{path}/words")
    counted = spark.read.parquet(f"{path}/words")
    texts = counted.where("word = ''").first()
    common = spark.createDataFrame([(w,) for w in COMMON_WORDS], "word string")
    often = counted.where((F.col("word") != "") & (F.col("texts") >= KNOWN_WORD_SHARE * (texts["texts"] if texts else 0)))
    known = often.select("word").union(common).distinct()
    model = train(sample_findings(spark) if labelled is None else labelled, known)
    judged = model.transform(with_features(candidates(docs), known))
    likelihood = F.get(vector_to_array("probability"), F.lit(1))
    return judged.select(
        "doc_id", "at", "candidate", likelihood.alias("likelihood"), (likelihood >= 0.5).alias("secret")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; other columns unchanged.

    Secrets of less than ``DISTINCTIVE`` characters are only masked where they are assigned, as other
    words may contain them.
    """
    found = (
        find_secrets(spark, docs, labelled)
        .where("secret")
        .groupBy(F.col("doc_id").alias("secrets_of"))
        .agg(F.sort_array(F.collect_set("candidate"), asc=False).alias("secrets_found"))
    )

    def mask(text: Column, secret: Column) -> Column:
        quoted = F.concat(F.lit(rf"(?<={ASSIGNED}\\?[\"']?|(?i:bearer|basic)\s)\Q"), F.replace(secret, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
        return F.when(F.length(secret) < DISTINCTIVE, F.regexp_replace(text, quoted, F.lit(MASK))).otherwise(
            F.replace(text, secret, F.lit(MASK))
        )

    masked = F.aggregate("secrets_found", F.col("text"), mask)
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("secrets_of")), "left")
    return joined.withColumn("text", F.when(F.col("secrets_of").isNull() & F.col("secrets_found").isNull(), F.col("text")).otherwise(masked)).select(docs.columns)
