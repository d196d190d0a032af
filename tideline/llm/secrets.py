"""Credentials left in texts: candidate strings, and a random forest that removes false alarms.

Everything here is DataFrame expressions and Spark's own forest; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.session import materialize

#: A run of 16 or more characters as keys and hashes have them, with a digit in it.
KEY_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"

#: The place right after a credential's name and = or :, and after the value's opening quote.  The first two conditions
#: only save time.
AFTER_NAME = (r"(?<=[:=>\h\"'`])(?<=[:=>]\h{0,20}[\"'`]?)"
              r"(?<=(?i:secret|token|passw(?:or)?d|passphrase|passcode|pass(?![a-z])|pwd|api.?key|access.?key|private.?key|"
              r"auth(?!or)|credential)[\w.-]{0,40}[\"'`]?\]?\h{0,20}(?:=>|:=|={1,3}|:)\h{0,20}[\"'`]?)")

#: A value in quotes ends at the closing quote.  One without ends at white space, or where the next setting begins;
#: closing brackets and punctuation at its end belong to the text around it.  Possessive repeats need no stack.
VALUE = (r"(?:(?<=\")(?:\\.|[^\"\\\r\n])++(?=\")|(?<=')(?:\\.|[^'\\\r\n])++(?=')|(?<=`)[^`\r\n]++(?=`)|"
         r"(?![\"'`=:>]|[{\[(]++(?:\s|[\"'`]|\w{1,40}+\h?[:=]|$))"
         r"(?:(?![\"'`]?[.,;)\]}>]{0,3}(?:\s|$)|[\"'`][,;:)\]}>]|[;&,][\w.-]{1,40}+=)\S)++)")

CANDIDATE = f"{AFTER_NAME}{VALUE}|{KEY_RUN}"

#: Words that stand beside credentials, and beside strings that only look like them.
SECRET_WORDS = (r"(?i)(?:secret|token|passw(?:or)?d|passphrase|passcode|pass(?![a-z])|pwd|api.?key|access.?key|auth|bearer|"
                r"credential|private)")
HARMLESS_WORDS = r"(?i)(?:sha-?[0-9]*|md5|commit|checksum|digest|etag|uuid|version|isbn|card|phone|tel|order|example|sample)"

#: Words of identifiers and placeholders; a string made of them is no random key.
DICTIONARY = ("access account admin alpha api app auth base beta bucket build cache class client cloud code color config "
              "count data date debug default demo device dummy email error event example field file filter format "
              "function global group handler hash header height home host html http image index info input install "
              "integer item java json key label large layout level library list local lock login main manager master "
              "message method model module name network node null number object order output package page param "
              "password path phone placeholder plugin policy port product profile project public python query queue "
              "read record region release report request resource response result root sample schema script search "
              "secret server service session setting size small source stage start state static status storage store "
              "stream string style system table target task temp template test text thread time title token type "
              "update upload user utils value version view virtual web width window worker write your").split()

FEATURES = ("length", "runs", "turns", "variety", "digits", "dictionary", "in_path", "test_path", "assigned", "quoted",
            "secret_word", "harmless_word", "stand_in")

#: Findings whose nature their form gives away: issued keys and named passwords, against plain numbers and identifiers.
KNOWN_SECRET = (r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|AIza[0-9A-Za-z_-]{35}|xox[abprs]-[0-9A-Za-z-]{10,}|"
                r"sk_live_[0-9A-Za-z]{16,})$")
KNOWN_HARMLESS = r"^(?:[0-9_+/-]+|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[A-Za-z]+(?:[_/-][A-Za-z]+)+[_/-]?[0-9]{1,4})$"
#: What stands where a credential would: variables, calls, types, empty values and masks.
STAND_IN = (r"(?i)^(?:[$%<{].*|[\w.]+[(\[].*|(?:os|env|process|self|this|config|settings|args)\..*|[*x.•-]+|"
            r"none|null|nil|undefined|true|false|str|string|text|bytes|int|optional|required|any)$")
NAMED_SECRET = r"(?i)(?:secret|token|passw(?:or)?d|api_?key)(?:_?[0-9]{1,4})?[\"']?\s{0,20}[:=]\s{0,20}[\"']?$"


def secret_candidates(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Every string in the texts that might be a credential, with its surroundings and features.

    These are the values, of any length and characters, given to names such as ``password``, and anywhere else runs of
    16 or more characters as keys have them.  A value with blanks counts as a whole if it is in quotes.

    Returns ``doc_id``, ``start`` (characters before it), ``finding``, ``before`` and ``after`` (up to 40 and 20
    characters) and the columns of ``FEATURES``.  ``path`` names a column that says where a text comes from.
    """
    rows = (documents.where("text is not null")
            .select("doc_id", (F.col(path) if path else F.lit("")).cast("string").alias("path"), "text",
                    F.monotonically_increasing_id().alias("row"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"))
            .where(F.size("found") > 0)
            .withColumn("gaps", F.split("text", CANDIDATE, -1)))
    sized = rows.select(
        "doc_id", "path", "row",
        F.posexplode(F.arrays_zip("found", F.slice("gaps", 1, F.size("found")).alias("gap"),
                                  F.slice(F.concat(F.array(F.lit("")), F.transform("found", lambda f: F.right(f, F.lit(40)))),
                                          1, F.size("found")).alias("last"),
                                  F.slice("gaps", 2, F.size("found")).alias("next"))).alias("place", "f"))
    found = materialize(sized.select(
        "doc_id", "path", "row", "place", F.col("f.found").alias("finding"), F.right(F.concat("f.last", F.right("f.gap", F.lit(40))), F.lit(40)).alias("before"),
        F.left("f.next", F.lit(20)).alias("after"), F.length("f.gap").alias("gap")))
    so_far = Window.partitionBy("row").orderBy("place")
    found = found.withColumn("start", F.sum(F.col("gap") + F.length("finding")).over(so_far) - F.length("finding"))

    def share(part: Column) -> Column:
        return part / F.length("finding")

    def has(where: str, pattern: str) -> Column:
        return F.col(where).rlike(pattern).cast("double")

    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("finding", "[a-z]", "a"), "[A-Z]", "b"), "[0-9]", "c")
    left = F.regexp_replace(F.lower("finding"), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    return found.select(
        "doc_id", "start", "finding", "before", "after",
        F.length("finding").cast("double").alias("length"),
        share(F.length(F.regexp_replace(kinds, r"(.)\1+", "$1"))).alias("runs"),
        share(F.regexp_count(kinds, F.lit("[ab](?=c)"))).alias("turns"),
        share(F.size(F.array_distinct(F.split("finding", "")))).alias("variety"),
        share(F.length(F.regexp_replace("finding", "[^0-9]", ""))).alias("digits"),
        (1 - share(F.length(left))).alias("dictionary"),
        F.greatest(has("finding", "/.*/"), has("before", r"(?:/|\.\w{2,4}[?#])$")).alias("in_path"),
        F.coalesce(has("path", "(?i)test|example|fixture|docs?/|mock"), F.lit(0.0)).alias("test_path"),
        has("before", r"[\w\"'`\]]\s*[:=]>?\s*[\"'`]?$").alias("assigned"), has("before", "[\"'`]$").alias("quoted"),
        has("before", SECRET_WORDS).alias("secret_word"),
        F.greatest(has("before", HARMLESS_WORDS), has("after", HARMLESS_WORDS)).alias("harmless_word"),
        has("finding", STAND_IN).alias("stand_in"))


def findings_known_by_form(candidates: DataFrame) -> DataFrame:
    """The candidates whose form or name settles what they are, with ``label`` 1 (secret) or 0."""
    label = (F.when(F.col("finding").rlike(KNOWN_SECRET), 1.0).when(F.col("finding").rlike(STAND_IN), 0.0)
             .when(F.col("before").rlike(NAMED_SECRET), 1.0).when(F.col("finding").rlike(KNOWN_HARMLESS), 0.0))
    return candidates.withColumn("label", label).where("label is not null")


def judged_secrets(candidates: DataFrame, labelled: DataFrame, trees: int = 20, depth: int = 6,
                   max_findings: int = 20_000) -> DataFrame:
    """Judge candidates with a random forest learnt from labelled findings.

    Both tables come from ``secret_candidates``; ``labelled`` has a ``label`` too.  At most ``max_findings`` labelled
    findings, picked by hash, train the forest.  Returns ``doc_id``, ``start``, ``finding``, ``probability`` and
    ``secret`` (probability of at least one half).  If the labels are all alike, the probability is their smoothed share.
    """
    chosen = materialize(labelled.select(*FEATURES, "label", F.xxhash64("finding", "before").alias("pick"))
                         .orderBy("pick").limit(max_findings).drop("pick"))
    counts = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    if len(counts) < 2:
        share = (counts.get(1.0, 0) + 1) / (sum(counts.values()) + 2)
        judged = candidates.withColumn("probability", F.lit(share))
    else:
        vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(vector.transform(chosen))
        judged = forest.transform(vector.transform(candidates)).withColumn(
            "probability", vector_to_array("probability")[1])
    return judged.select("doc_id", "start", "finding", "probability", (F.col("probability") >= 0.5).alias("secret"))
