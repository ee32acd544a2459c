"""Credential findings in texts, with false positives removed by a random forest.

A scan finds long runs of key-like characters, and whatever follows a sign of a credential, of
any length and characters: an assignment to its name, an authorization scheme, the user's name
in an address, or the first line of a private key.  With the credentials it finds card numbers,
identifiers, paths, placeholders and plain words.  The forest tells them apart by the candidate's
length, how often its characters change kind, how much of it dictionary words cover, the
path it was found under and the words around it.  It learns from labelled findings; where there
are none, from made-up credentials and look-alikes planted between the corpus' own words.

The dictionary is the corpus' own: letter runs that at least ``DICTIONARY_DOCUMENTS``
documents use outside candidates.  Everything runs on the JVM; the forest is fitted on at
most ``TRAINING_ROWS`` labelled findings and applied to all.

Defined results: null and empty texts have no findings; repeated rows have repeated
findings; with fewer than two kinds of label every finding is kept, without a probability;
an empty table gives no rows; other columns are ignored.  Findings are returned as
digests, never as text.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.text import filled, let, read_table
from feedkeeper.session import materialize

#: A credential's name with the sign that assigns a value to it.
ASSIGNMENT = (r"(?i:token|secret|authorization|passw(?:or)?d|passphrase|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth|credentials?)"
              r"(?i:[_-]?key)?[\"']?\s*+[:=]++>?+\s*+")
#: A value in quotes, or one up to white space, closing marks or the next setting of the same line.
VALUE = (r"(?:\"(?!\s*\")[^\r\n]+?(?=(?<!\\)\")|'(?!\s*')[^\r\n]+?(?=(?<!\\)')"
         r"|[\"']?[^\s\"']\S*?(?=[,;)}\]\"'>]{0,4}(?:\s|$)|[&;][\w.-]+=))")
#: Other signs that a credential follows, each with the credential's own form.
SCHEME, SCHEME_VALUE = r"(?<![A-Za-z])(?:Bearer|Basic)\s++", r"[A-Za-z0-9._~+/-]{6,}+=*"
ADDRESS, ADDRESS_VALUE = r"://[^\s/:@\"']*+:", r"[^\s/@\"']+(?=@)"
KEY_BLOCK, KEY_BLOCK_VALUE = r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*+", r"[A-Za-z0-9+/=\s]*[A-Za-z0-9+/=]"
#: At least 16 characters of keys and encodings, one of them a digit, that are not themselves the name in an assignment.
KEY = (r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])(?=[A-Za-z0-9_+/-]{16})"
       rf"(?![A-Za-z0-9_+/-]*{ASSIGNMENT}[\"']?[^\s\"'])[A-Za-z0-9_+/-]{{16,}}+={{0,2}}")
#: A candidate; the first group is the assignment before it, if there is one.
CANDIDATE = (rf"({ASSIGNMENT}(?:{SCHEME})?)(?:{VALUE})|{SCHEME}{SCHEME_VALUE}|{ADDRESS}{ADDRESS_VALUE}|{KEY_BLOCK}{KEY_BLOCK_VALUE}|{KEY}")
SIGN = rf"(?:{ASSIGNMENT}(?:{SCHEME})?|{SCHEME}|{ADDRESS}|{KEY_BLOCK})[\"']?"
CONTEXT = 60
DICTIONARY_DOCUMENTS = 3
TRAINING_ROWS = 20_000
PLANTED_TEXTS = 4000
NUMBERS = ("n_chars", "changes", "digits", "variety", "coverage")
WORDS = ("path", "word_before", "second_before", "word_after")


def findings(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate: ``doc_id``, ``path``, ``place`` in the text, ``candidate`` and the text around it."""
    def around(gaps: Column) -> Column:
        def parts(found: Column, i: Column) -> Column:
            return let(F.regexp_extract(found, f"^{SIGN}", 0), lambda name: F.struct(
                i.alias("place"), F.substr(found, F.char_length(name) + 1).alias("candidate"),
                F.right(F.concat(F.get(gaps, i), name), F.lit(CONTEXT)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(CONTEXT)).alias("after")))
        return F.transform(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), parts)
    texts = docs.select(docs["doc_id"].alias("doc_id"), filled(docs[path]).alias("path"), filled(docs["text"]).alias("text"))
    return (texts.select("doc_id", "path", F.explode_outer(let(F.split("text", CANDIDATE), around)).alias("found"))
            .where("found is not null").select("doc_id", "path", "found.*"))


def _letter_runs(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), "[^a-z]+"), lambda run: F.char_length(run) >= 3))


def dictionary(docs: DataFrame, documents: int = DICTIONARY_DOCUMENTS) -> DataFrame:
    """Letter runs that enough documents use outside candidates, as ``word``."""
    outside = F.regexp_replace(filled(docs["text"]), CANDIDATE, "$1 ")
    return (docs.select(F.explode_outer(_letter_runs(outside)).alias("word")).where("word is not null")
            .groupBy("word").agg(F.count("*").alias("documents")).where(F.col("documents") >= documents).select("word"))


def with_features(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with the numbers and words that the forest looks at."""
    runs = found.select("candidate").distinct().select(
        F.col("candidate").alias("covered"), F.explode_outer(_letter_runs(F.col("candidate"))).alias("run"))
    covered = (runs.join(words, runs["run"] == words["word"]).groupBy("covered")
               .agg(F.sum(F.char_length("run")).alias("letters")))
    candidate, length = F.col("candidate"), F.char_length("candidate")
    kinds = candidate
    for kind, mark in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")):
        kinds = F.regexp_replace(kinds, kind, mark)
    before, after = F.split(F.lower("before"), r"[^\p{L}\p{N}]+"), F.split(F.lower("after"), r"[^\p{L}\p{N}]+")
    pick = lambda words, k: F.coalesce(F.get(F.filter(words, lambda w: w != ""), F.lit(k)), F.lit(""))
    return found.join(covered, found["candidate"] == covered["covered"], "left").withColumns({
        "n_chars": length.cast("double"), "changes": (F.char_length(kinds) - 1) / length,
        "digits": F.char_length(F.regexp_replace(candidate, "[^0-9]+", "")) / length,
        "variety": F.size(F.array_distinct(F.split(candidate, ""))) / length,
        "coverage": F.least(F.lit(1.0), F.coalesce("letters", F.lit(0)) / length),
        "word_before": pick(F.reverse(before), 0), "second_before": pick(F.reverse(before), 1), "word_after": pick(after, 0),
    }).drop("covered", "letters")


def planted(docs: DataFrame, texts: int = PLANTED_TEXTS) -> DataFrame:
    """Texts with one made-up credential (``label`` 1) or look-alike (0) each, among the first words of at most ``texts`` documents.

    The same signs introduce both: what follows them decides.
    """
    words = F.slice(F.filter(F.split(filled(docs["text"]), r"\s+", 40), lambda w: w.rlike(r"^\p{L}{1,30}$")), 1, 12)
    chosen = (docs.select(words.alias("words"), filled(docs["source"]).alias("source"), F.sha2(filled(docs["text"]), 256).alias("digest"))
              .where(F.size("words") == 12).groupBy("digest").agg(F.min(F.struct("words", "source")).alias("first"))
              .orderBy("digest").limit(texts).select("digest", "first.*"))
    digest, word = F.col("digest"), lambda k: F.get("words", F.lit(k))
    pick = lambda place, options: F.get(F.array(*options), (F.conv(F.substring(digest, place, 4), 16, 10).cast("int") % len(options)).cast("int"))
    packed = F.base64(F.unhex(digest))
    name = pick(1, [F.lit(n) for n in ("token", "password", "api_key", "SECRET_KEY", "pwd", "access-key")])
    real = pick(5, [F.left(digest, F.lit(40)), F.left(packed, F.lit(32)), packed, F.concat(F.initcap(word(0)), F.left(digest, F.lit(4)), F.lit("!")),
                    F.concat(F.lit("sk_"), F.left(packed, F.lit(20))), F.translate(F.left(packed, F.lit(12)), "0123456789+/", "kqvzxjwygfhb")])
    false = pick(5, [F.lit("${SECRET}"), F.lit("null"), F.lit("changeme"), word(1), F.lit("<password>"), F.lit("********")])
    signed = lambda value: pick(9, [F.concat(name, F.lit(' = "'), value, F.lit('"')), F.concat(name, F.lit(": "), value),
                                    F.concat(F.lit("Authorization: Bearer "), value), F.concat(F.lit("Basic "), value), F.concat(F.lit("db://admin:"), value, F.lit("@host"))])
    number = F.concat(F.lit("no "), F.translate(F.left(digest, F.lit(18)), "abcdef", "123456"))
    path = F.concat(F.lit("see /"), F.concat_ws("/", word(2), word(3), word(4), word(5), F.lit("2024")))
    prose = F.concat(F.lit("the "), name, F.lit(": "), word(6), F.lit(" "), word(7))
    around = lambda part: F.concat_ws(" ", F.slice("words", 1, 5), part, F.slice("words", 8, 5))
    both = F.array(F.struct(F.lit(1.0).alias("label"), around(signed(real)).alias("text")),
                   F.struct(F.lit(0.0).alias("label"), around(pick(13, [signed(false), number, path, prose])).alias("text")))
    return chosen.select("source", F.xxhash64("digest").alias("doc_id"), F.explode(both).alias("made")).select("doc_id", "source", "made.*")


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """A forest fitted on at most ``rows`` findings with a ``label``; None without labels of both kinds."""
    sample = materialize(labelled.where("label is not null").select("label", *NUMBERS, *WORDS)
                         .orderBy(F.xxhash64(*NUMBERS, *WORDS)).limit(rows))
    if sample.select("label").distinct().count() < 2:
        return None
    hasher = FeatureHasher(inputCols=[*NUMBERS, *WORDS], outputCol="features", numFeatures=512)
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, featureSubsetStrategy="0.3", seed=7)
    return PipelineModel([hasher, forest.fit(hasher.transform(sample))])


def judged(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``features`` with the ``probability`` of a real credential and the verdict ``is_secret``."""
    if model is None:
        return features.withColumns({"probability": F.lit(None).cast("double"), "is_secret": F.lit(True)})
    scored = model.transform(features).withColumn("probability", vector_to_array("probability")[1])
    return scored.withColumn("is_secret", F.col("probability") >= 0.5)


def planted_features(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The labelled findings in ``planted`` texts, with their features."""
    made = materialize(planted(docs))
    labels = made.select(F.concat("doc_id", F.lit(" "), F.col("label").cast("int")).alias("made_id"), "source", "text", "label")
    found = findings(labels.select(F.col("made_id").alias("doc_id"), "source", "text"))
    return with_features(found, words).withColumn("label", F.right("doc_id", F.lit(1)).cast("double"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate in the documents with its verdict, by a forest that learned from planted ones."""
    docs = read_table(spark, tables_dir, "documents")
    words = materialize(dictionary(docs))
    model = fit(planted_features(docs, words))
    found = materialize(findings(docs))  # the scan is the costly part, and the features read it twice
    return judged(with_features(found, words), model).select(
        "doc_id", "path", "place", F.sha2("candidate", 256).alias("candidate_sha256"), *NUMBERS, "probability", "is_secret")
