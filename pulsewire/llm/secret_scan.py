"""Secrets in texts: candidate strings, judged by a random forest that removes false positives.

Candidates are

* runs of letters, digits and ``+/_=-`` of at least ``SHORTEST`` characters with a digit in them, or
  of ``SHORTEST_LETTERS`` with several changes from small to capital letters;
* anything of ``SHORTEST_VALUE`` characters or more that is assigned to a credential's name.

The forest looks at a candidate's length, how it changes between kinds of characters, how hard it is
to pronounce, how much of it dictionary words cover, whether it belongs to a path or begins like the
keys of a known service, and the words before it. It is trained with Spark ML on labelled findings
and then written out as a column expression, so that scanning is one projection over the texts.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHORTEST, SHORTEST_LETTERS, SHORTEST_VALUE = 16, 20, 6
CANDIDATE = r"[A-Za-z0-9+/_=\-]{%d,}" % SHORTEST
WORDS = ("about account admin after build cache client config content data default demo error example file from "
         "header home http image index info item key lib local main model module name node number order page path "
         "public release report request response server service source static status system table task temp test "
         "time title type update user value version with "
         "your here change none null true false required empty example password secret token enter field must basic missing")
CREDENTIAL = r"(?i)(token|secret|passw|pwd|api.?key|auth|credential|bearer|private.?key|access.?key)"
# A credential's name, a sign of assignment and what is assigned: names end before quotes, values at them.
ASSIGNED = CREDENTIAL + r"""[\w.\-]{0,30}["'`\]]{0,2}\s{0,3}(?::=|=>|=|:)\s{0,3}(?:bearer\s{1,3})?["'`]?([^\s"'`,;<>(){}\[\]]{%d,200})""" % SHORTEST_VALUE
# How keys of widely used services begin.
ISSUED = r"^(AKIA|ASIA|ghp_|gho_|github_pat_|glpat-|sk_live_|rk_live_|sk-|xox[bap]-|AIza|SG\.|eyJ)"
DIGEST = r"(?i)(sha\d*|md5|crc|hash|digest|checksum|commit|revision|uuid|etag|card|phone|order|invoice|serial|id)\W*$"
MASK = "[secret]"


def features(value: Column, word: Column, before: Column) -> dict[str, Column]:
    """What the forest looks at: of a candidate, of the word it stands in, and of the two before."""
    length = F.char_length(value)

    def share(pattern):
        return F.regexp_count(value, F.lit(pattern)) / length

    covered = length - F.char_length(F.regexp_replace(F.lower(value), "(" + "|".join(WORDS.split()) + ")", ""))
    return {
        "length": length.cast("double"), "digits": share(r"\d"), "upper": share("[A-Z]"), "signs": share(r"[+/_=\-]"),
        "changes": share(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])|[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "hexadecimal": share("[0-9A-Fa-f]"), "dictionary": covered / length, "symbols": share("[^A-Za-z0-9]"),
        "unpronounceable": share("(?i)[b-df-hj-np-tv-z]{4}"), "issued": value.rlike(ISSUED).cast("double"),
        "repeated": share(r"(.)\1\1"),
        "path": (F.regexp_count(word, F.lit(r"[/\\.]|://")) / F.char_length(word)),
        "credential": (before.rlike(CREDENTIAL) | word.rlike(CREDENTIAL + r"\w*\W*[=:]")).cast("double"),
        "digest": before.rlike(DIGEST).cast("double"), "assigned": F.concat_ws(" ", before, word).rlike(r"[=:]\s*\W?\w").cast("double"),
    }


def _tree(node, names: list[str], at) -> Column:
    """A decision tree as an expression: the share of secrets in the leaf that ``at`` falls into."""
    if node.subtreeDepth() == 0:
        no, yes = node.impurityStats().stats()
        return F.lit(yes / (yes + no))
    split = node.split()
    return (F.when(at(names[split.featureIndex()]) <= split.threshold(), _tree(node.leftChild(), names, at))
            .otherwise(_tree(node.rightChild(), names, at)))


class SecretForest:
    """A forest fitted to labelled findings: ``value``, ``word``, ``before`` and ``secret`` (0 or 1)."""

    def __init__(self, findings: DataFrame, trees: int = 12, depth: int = 5, seed: int = 3):
        columns = features(F.col("value"), F.col("word"), F.col("before"))
        self.names = list(columns)
        rows = findings.where("value is not null and secret is not null").select(
            F.col("secret").cast("double").alias("label"), *(F.coalesce(c, F.lit(0.0)).alias(n) for n, c in columns.items()))
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird")
        self.model = forest.fit(VectorAssembler(inputCols=self.names, outputCol="features").transform(rows))

    def score(self, candidate: Column) -> Column:
        """Chance that a candidate, a struct of the features, is a secret."""
        trees = [_tree(t._call_java("rootNode"), self.names, candidate.getField) for t in self.model.trees]
        return sum(trees[1:], trees[0]) / len(trees)


def example_findings(spark: SparkSession, n: int = 6000) -> DataFrame:
    """Labelled findings to start from, invented from patterns: no real credentials.

    Secrets are random strings assigned to a name that tells their purpose; the others are
    digests, numbers, identifiers, paths and long words."""
    rows = spark.range(n).select("id", *(F.sha2(F.concat_ws("-", F.lit(k), "id"), 256).alias(f"h{k}") for k in range(3)),
                                 F.pmod(F.xxhash64("id"), F.lit(1000)).alias("r"))
    name = F.element_at(F.array(*map(F.lit, ["token", "secret", "password", "api_key", "auth_token", "access-key",
                                             "TOKEN", "client_secret"])), (F.col("r") % 8 + 1).cast("int"))
    random64 = F.regexp_replace(F.base64(F.unhex("h1")), "[+/=]", "x")
    secret = F.when(F.col("r") % 3 == 0, F.left("h0", F.lit(40))).when(F.col("r") % 3 == 1, F.left(random64, F.lit(32))) \
        .otherwise(F.upper(F.left("h0", F.lit(40))))
    number = F.left(F.translate("h2", "abcdef", "123456"), F.lit(16))
    words = F.array(*map(F.lit, WORDS.split()))
    word = [F.element_at(words, F.pmod(F.xxhash64("id", F.lit(k)), F.lit(len(WORDS.split()))).cast("int") + 1) for k in range(4)]
    letters = F.translate(F.left("h1", F.lit(24)), "0123456789", "ghkmpqrtwz")
    short = F.concat(F.initcap(word[0]), F.element_at(F.array(*map(F.lit, "!#$.-_")), (F.col("r") % 6 + 1).cast("int")),
                     F.left("h2", F.lit(4)), F.when(F.col("r") % 2 == 0, F.initcap(word[1])).otherwise(F.lit("")))
    key = F.concat(F.element_at(F.array(*map(F.lit, ["AKIA", "ghp_", "sk_live_", "glpat-", "AIza"])), (F.col("r") % 5 + 1).cast("int")),
                   F.when(F.col("r") % 5 == 0, F.upper(F.left("h0", F.lit(16)))).otherwise(F.left(random64, F.lit(30))))

    def given(value):
        return F.concat(name, F.lit(" = "), value)

    kinds = [  # value, the word it stands in, the words before it, secret
        (short, given(short), F.lit(""), 1),
        (letters, given(letters), F.lit(""), 1),
        (key, key, F.concat_ws(" ", word[0], word[1]), 1),
        (word[2], given(word[2]), F.lit(""), 0),
        (F.concat_ws("_", word[0], word[1]), given(F.concat_ws("_", word[0], word[1])), F.lit(""), 0),
        (F.concat_ws(".", word[0], word[1], word[2]), given(F.concat_ws(".", word[0], word[1], word[2])), F.lit(""), 0),
        (F.repeat(F.lit("x"), F.col("r").cast("int") % 20 + 6), given(F.repeat(F.lit("x"), F.col("r").cast("int") % 20 + 6)), F.lit(""), 0),
        (F.concat(*map(F.initcap, word)), F.concat(*map(F.initcap, word), F.lit("()")), word[0], 0),
        (secret, F.concat(F.lit('"'), secret, F.lit('"')), F.concat(name, F.lit(" =")), 1),
        (secret, F.concat(name, F.lit("="), secret), F.concat_ws(" ", word[0], word[1]), 1),
        (secret, F.concat(secret, F.lit(",")), F.concat(F.lit('"'), name, F.lit('":')), 1),
        (F.left("h0", F.lit(40)), F.left("h0", F.lit(40)), F.concat(word[0], F.lit(" commit")), 0),
        (F.col("h0"), F.col("h0"), F.lit("sha256 ="), 0),
        (number, number, F.concat_ws(" ", word[0], word[1]), 0),
        (number, F.concat(number, F.lit(".")), F.concat(word[0], F.lit(" card")), 0),
        (F.concat_ws("_", *word, F.lit("2")), F.concat(F.lit("/"), F.concat_ws("_", *word, F.lit("2")), F.lit(".txt")), word[1], 0),
        (F.concat_ws("/", *word, "r"), F.concat(F.lit("https://www.site.org/"), F.concat_ws("/", *word, "r")), F.lit("see"), 0),
        (F.concat_ws("-", *(F.substring("h1", a, b) for a, b in [(1, 8), (9, 4), (13, 4), (17, 12)])), F.lit("id"), F.lit("id ="), 0),
    ]
    made = [F.struct(v.alias("value"), w.alias("word"), b.alias("before"), F.lit(s).alias("secret")) for v, w, b, s in kinds]
    return rows.select(F.element_at(F.array(*made), (F.col("id") % len(made) + 1).cast("int")).alias("x")).select("x.*")


def with_secrets(docs: DataFrame, forest: SecretForest, text_col: str = "text", out: str = "secrets",
                 least: float = 0.5) -> DataFrame:
    """Add ``out``: the secrets of each text, as an array of ``value`` and ``score``.

    Those found by their form come first, in order, then those that only an assignment tells. Null and
    empty texts have none; a secret that occurs twice is listed twice. Column names that begin with
    ``_scan`` are reserved."""
    columns = docs.columns
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.withColumn("_scan_words", F.split(text, r"\s+"))
    # Only words long enough to hold a candidate are looked at again.
    mixed = "([a-z]+[A-Z]+){3}"
    places = F.expr(f"filter(transform(_scan_words, (w, i) -> if(octet_length(w) >= {SHORTEST} and (w rlike '[0-9]' or "
                    f"(octet_length(w) >= {SHORTEST_LETTERS} and w rlike '{mixed}')), i, -1)), i -> i >= 0)")
    own_form = f"v -> v rlike '[0-9]' or (octet_length(v) >= {SHORTEST_LETTERS} and v rlike '{mixed}')"
    by_form = F.expr(f"""flatten(transform(_scan_at, i -> transform(
        filter(regexp_extract_all(_scan_words[i], '{CANDIDATE}', 0), {own_form}), v -> struct(
            v as value, _scan_words[i] as word, concat_ws(' ', get(_scan_words, i - 2), get(_scan_words, i - 1)) as before))))""")
    given = F.transform(F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(0)), lambda m: F.struct(
        F.regexp_extract(m, ASSIGNED, 2).alias("value"), m.alias("word"), F.lit("").alias("before")))
    known = F.transform("_scan_form", lambda x: x.value)
    by_name = F.filter(given, lambda x: ~F.exists(known, lambda k: F.contains(x.value, k) | F.contains(k, x.value)))
    found = (split.withColumn("_scan_at", places).withColumn("_scan_form", by_form)
             .withColumn("_scan_found", F.when(text.rlike(ASSIGNED), F.concat("_scan_form", by_name)).otherwise(F.col("_scan_form"))))
    described = F.transform("_scan_found", lambda x: F.struct(x.value.alias("value"), *(
        F.coalesce(c, F.lit(0.0)).alias(n) for n, c in features(x.value, x.word, x.before).items())))
    scored = F.transform("_scan_described", lambda x: F.struct(x.value.alias("value"), forest.score(x).alias("score")))
    return (found.select(*columns, described.alias("_scan_described")).select(*columns, scored.alias("_scan_scored"))
            .select(*[c for c in columns if c != out], F.filter("_scan_scored", lambda x: x.score >= least).alias(out)))


def mask_secrets(docs: DataFrame, forest: SecretForest, text_col: str = "text") -> DataFrame:
    """``docs`` with each secret in ``text_col`` replaced by a mask; nothing else changes."""
    masked = F.aggregate("_scan_secrets", F.col(text_col), lambda text, x: F.replace(text, x.value, F.lit(MASK)))
    found = with_secrets(docs, forest, text_col, "_scan_secrets")
    return found.withColumn(text_col, F.when(F.size("_scan_secrets") > 0, masked).otherwise(F.col(text_col))).select(*docs.columns)


def secret_job(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in all ``documents``, by document and order in its text; values are digested."""
    found = with_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                         SecretForest(example_findings(spark)))
    return found.select("doc_id", F.posexplode("secrets").alias("place", "secret")).select(
        "doc_id", "place", F.sha2("secret.value", 256).alias("value_sha256"),
        F.char_length("secret.value").alias("length"), "secret.score")
