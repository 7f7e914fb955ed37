"""Find credentials in documents: patterns propose, a random forest rejects false alarms.

Candidates are long unbroken runs that mix letters and digits, and quoted or bare
values that follow ``=`` or ``:``.  The forest judges each by its length, its
character transitions, how much of it is made of dictionary words, the path it
came from and the words beside it.  The dictionary is every word that stands in
at least ``MIN_WORD_COUNT`` places of the documents.

Train on reviewed findings where there are some (``labelled``).  Without them the
candidates are labelled by how they are written: a random-looking value assigned
to a name such as ``token`` or ``password`` is a credential, and so is a key that
shows it by itself, by the prefix of a known issuer or by a long random run; words
such as ``commit`` beside a value make it harmless.  At most ``MAX_LABELLED`` rows of
each label, chosen by hash, train the forest.  It also sees the keys among them without
their surroundings and beside a harmless word, so that it learns to tell keys that
stand alone even where texts hold few.  If either label is missing, no forest can be
fitted and the written form decides.

Everything is DataFrame and Spark ML operations.  Null and empty texts hold no
candidate.  A value that repeats in a text is judged at each place and is one finding,
with its first place and its highest probability; equal rows each get theirs; extra
columns stay as they are.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.tables import saved
from tractwise.sources.tables import read_table

RUN = r"(?<![A-Za-z0-9_+/.~-])(?=[A-Za-z_+/.~-]{0,200}+[0-9])[A-Za-z0-9_+/.~-]{16,}={0,2}"
#: The first two conditions follow from the third and rule out most places at once.
ASSIGNED = r"""(?<=[:= "'])(?<=[:=][ "']{0,3})(?<=[A-Za-z0-9_]["' ]{0,2}[:=][ "']{0,3})[A-Za-z0-9_+/.~!@$%^&*-]{8,}={0,2}"""
CANDIDATE = f"{RUN}|{ASSIGNED}"
CREDENTIAL_NAME = r"(?i)(token|secret|passw(or)?d|passphrase|api[_-]?key|access[_-]?key|credential|auth)"
ASSIGNMENT = CREDENTIAL_NAME + r"""\w*["' ]{0,2}[:=]\s*["']?$"""
HARMLESS_NAME = r"(?i)\b(example|sample|dummy|placeholder|changeme|commit|checksum|sha1|sha256|md5|digest|etag|uuid)\b(?!\.)"
TEST_PATH = r"(?i)(test|example|sample|mock|fixture|docs?/)"
#: Keys whose issuer marks them.
ISSUED_KEY = (r"^((AKIA|ASIA)[A-Z0-9]{16}\b|gh[opsur]_[A-Za-z0-9]{30}|github_pat_|glpat-|xox[abeprs]-|[sr]k_(live|test)_|sk-[A-Za-z0-9_-]{20}"
              r"|AIza[A-Za-z0-9_-]{35}|npm_[A-Za-z0-9]{36}|eyJ[A-Za-z0-9_-]{8,}\.eyJ)")
#: One run without the dots and many slashes of paths and addresses; a full stop may follow it.
LONE_RUN = r"^[A-Za-z0-9_+/-]{20,}\.?={0,2}$"
MIN_WORD_COUNT = 5
MAX_LABELLED = 20_000
MASK = "[secret]"

FEATURES = ("n_chars", "digits", "uppers", "marks", "class_changes", "vowel_changes", "distinct_chars",
            "dictionary", "issued", "test_path", "credential_before", "assigned", "harmless_beside")


def candidates(docs: DataFrame, text: str = "text", path: str = "source") -> DataFrame:
    """Every place of a candidate value in each distinct text and path, with the text on either side."""
    found = (docs.where(F.col(text).rlike(CANDIDATE))
             .select(F.sha2(text, 256).alias("text_key"), F.col(path).cast("string").alias("path"), F.col(text).alias("text"))
             .withColumn("values", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)))
             .withColumn("gaps", F.split("text", CANDIDATE, -1))
             .withColumn("next", F.expr("""aggregate(
                 transform(values, (v, i) -> length(gaps[i]) + length(v)), array(1),
                 (places, n) -> concat(places, array(element_at(places, -1) + n)))"""))
             .select("text_key", "path", "text", F.expr(
                 "inline(transform(values, (v, i) -> struct(v AS value, next[i] + length(gaps[i]) AS start)))")))
    return found.select(
        "text_key", "path", "value", "start",
        F.expr("substring(text, greatest(start - 60, 1), start - greatest(start - 60, 1))").alias("before"),
        F.expr("substring(text, start + length(value), 40)").alias("after")).distinct()


def dictionary(docs: DataFrame, text: str = "text") -> DataFrame:
    """Lower-case words of four letters or more that the documents use often."""
    return (docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
            .groupBy("word").count().where(F.col("count") >= MIN_WORD_COUNT).select("word"))


def _share(column: str, pattern: str) -> Column:
    return F.regexp_count(column, F.lit(pattern)) / F.length(column)


def with_features(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add the forest's inputs to rows of value, before, after and path."""
    parts = found.select("value", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{4,}"), F.lit(0)))).alias("word")).distinct()
    covered = parts.join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    beside = F.concat_ws(" ", F.expr("right(before, 30)"), F.expr("left(after, 15)"))
    return (found.join(covered, "value", "left")
            .withColumn("n_chars", F.length("value").cast("double"))
            .withColumn("digits", _share("value", "[0-9]"))
            .withColumn("uppers", _share("value", "[A-Z]"))
            .withColumn("marks", _share("value", "[^A-Za-z0-9]"))
            .withColumn("class_changes", _share("value", "[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"))
            .withColumn("vowel_changes", _share("value", "(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])"))
            .withColumn("distinct_chars", F.size(F.array_distinct(F.split("value", ""))) / F.length("value"))
            .withColumn("dictionary", F.least(F.coalesce("covered", F.lit(0)) / F.length("value"), F.lit(1.0)))
            .withColumn("issued", F.col("value").rlike(ISSUED_KEY).cast("double"))
            .withColumn("test_path", F.coalesce(F.col("path").rlike(TEST_PATH), F.lit(False)).cast("double"))
            .withColumn("credential_before", F.col("before").rlike(CREDENTIAL_NAME).cast("double"))
            .withColumn("assigned", F.col("before").rlike(r"[:=]\s*[\"']?$").cast("double"))
            .withColumn("harmless_beside", beside.rlike(HARMLESS_NAME).cast("double"))
            .drop("covered"))


def shows_itself() -> Column:
    """Whether a value is written as a key whatever stands beside it."""
    random = (F.col("digits") > 0.05) & (F.col("dictionary") < 0.3) & (F.col("class_changes") > 0.15) & (F.col("marks") < 0.1)
    return (F.col("issued") == 1) | (F.col("value").rlike(LONE_RUN) & random)


def written_as_credential() -> Column:
    """Label of a candidate that nobody reviewed, by its written form."""
    random = (F.col("digits") > 0.05) & (F.col("dictionary") < 0.5) & (F.col("class_changes") > 0.05)
    return ((F.col("before").rlike(ASSIGNMENT) & random | shows_itself()) & (F.col("harmless_beside") == 0)).cast("double")


def _with_lone_keys(training: DataFrame) -> DataFrame:
    """Add each key that shows itself twice: standing alone, and beside a harmless word."""
    lone = (training.where((F.col("label") == 1) & shows_itself())
            .withColumns({"credential_before": F.lit(0.0), "assigned": F.lit(0.0)}))
    beside = F.explode(F.array(F.lit(0.0), F.lit(1.0)))
    return training.unionByName(lone.withColumn("harmless_beside", beside).withColumn("label", 1 - F.col("harmless_beside")))


def judge(found: DataFrame, words: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Add ``probability`` of being a credential to candidates.

    ``labelled`` has value, before, after, path and label (1 for a credential).
    """
    found = saved(with_features(found, words), "secret-candidates")
    if labelled is None:
        reviewed = found.withColumn("label", written_as_credential())
    else:
        reviewed = with_features(labelled, words).withColumn("label", F.col("label").cast("double"))
    counts = {row["label"]: row["count"] for row in reviewed.groupBy("label").count().collect()}
    if not counts.get(0.0) or not counts.get(1.0):
        return found.withColumn("probability", written_as_credential())
    order = F.xxhash64("value", "before")
    training = reviewed.where(F.col("label") == 0).orderBy(order).limit(MAX_LABELLED).unionByName(
        reviewed.where(F.col("label") == 1).orderBy(order).limit(MAX_LABELLED))
    if labelled is None:
        training = _with_lone_keys(training)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=11).fit(assembler.transform(training))
    scored = forest.transform(assembler.transform(found))
    probability = vector_to_array("probability")[1]
    if labelled is None:
        probability = F.when((F.col("issued") == 1) & (F.col("harmless_beside") == 0), 1.0).otherwise(probability)
    return scored.withColumn("probability", probability).select(*found.columns, "probability")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, text: str = "text",
                 path: str = "source") -> DataFrame:
    """Credentials per distinct text: text_key, path, value, start and probability."""
    judged = judge(candidates(docs, text, path), dictionary(docs, text), labelled)
    return (judged.groupBy("text_key", "path", "value")
            .agg(F.min("start").alias("start"), F.max("probability").alias("probability"))
            .where("probability >= 0.5"))


def mask_secrets(docs: DataFrame, labelled: DataFrame | None = None, text: str = "text",
                 path: str = "source") -> DataFrame:
    """The documents with every credential replaced by ``MASK``, columns unchanged."""
    key, values = "text_key", "secret_values"
    while key in docs.columns or values in docs.columns:
        key, values = key + "_", values + "_"
    longest_first = F.expr("array_sort(collect_set(value), (a, b) -> length(b) - length(a))")
    secrets = find_secrets(docs, labelled, text, path).groupBy(F.col("text_key").alias(key)).agg(longest_first.alias(values))
    suspect = F.coalesce(F.col(text).rlike(CANDIDATE), F.lit(False))
    masked = F.aggregate(F.coalesce(F.col(values), F.array().cast("array<string>")), F.col(text),
                         lambda whole, value: F.replace(whole, value, F.lit(MASK)))
    checked = (docs.where(suspect).withColumn(key, F.sha2(text, 256)).join(secrets, key, "left")
               .withColumn(text, masked).select(*(F.col(f"`{c}`") for c in docs.columns)))
    return docs.where(~suspect).unionByName(checked)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials found in the documents, one row per document and value.

    The value itself is not given away: its digest tells equal ones apart, and its
    first characters, at most a quarter of it, help to find it.
    """
    docs = read_table(spark, base_dir, "documents")
    found = find_secrets(docs)
    holders = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.sha2("text", 256).alias("text_key"), F.col("source").alias("path"))
    return (holders.join(found.withColumnRenamed("path", "found_path"), "text_key")
            .where(F.col("path").eqNullSafe(F.col("found_path")))
            .select("doc_id", F.sha2("value", 256).alias("value_sha256"),
                    F.expr("concat(left(value, least(4, length(value) div 4)), '...')").alias("preview"),
                    F.length("value").alias("n_chars"), "start", "probability"))
