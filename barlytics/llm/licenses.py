"""License detection with a paragraph classifier, using only DataFrame functions.

A multinomial logistic regression over sparse word n-grams predicts a paragraph's license family, or ``unknown``. It is
trained on augmented variants of known notices and on background paragraphs from the corpus, then calibrated on a
held-out split. A prediction is accepted only if the paragraph also contains most of a notice of that family.

Wrapped lines are treated as one paragraph. Comment markers and clauses that negate a license grant are ignored.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.license_notices import (
    GRANTING_VERBS,
    HARD_NEGATIVES,
    NOTICES,
    RIGHTS_RESERVED_FAMILY,
    STOP_WORDS,
)
from barlytics.llm.tables import (
    select_id_and_text,
    literal_table,
    sample_by_id,
    checkpoint_table,
)

UNKNOWN = "unknown"
MAX_BACKGROUND_PARAGRAPHS = 2_000
MIN_PROBABILITY = 0.5
MIN_TEMPLATE_SHARE = 0.6

# A line break ends a paragraph after a complete sentence, around a line without words, or before a line with a tag.
_MARKER = r"[^\p{L}\p{N}\n]"
_AFTER_SENTENCE = rf"(?<=[.!?\n]{_MARKER}{{0,8}}\n)(?!{_MARKER}*+\d+\.\d)"
PARAGRAPH_BREAK = rf"\n(?:{_AFTER_SENTENCE}|(?={_MARKER}*+(?:\n|SPDX-|Copyright\b)))"

_NEGATION = r"(?:not|never|no\W+longer|n['’]t)"
_DENIAL = rf"(?i){_NEGATION}\W+(?:be\W+|been\W+)?(?:{'|'.join(GRANTING_VERBS)})\b(?:(?!\bbut\b)[^.,;]|\.\d)*+"

_VARIANTS_PER_NOTICE = 40
_DROPPED_WORD_ONE_IN, _HELD_OUT_ONE_IN = 12, 4
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """A fitted license classifier.

    ``weights`` maps each ``gram`` to an array of per-class weights, and ``templates`` holds each family's notice
    bigrams. Every weighted n-gram contains one of the ``keywords``. All of these are derived from the notices, so their
    size does not depend on the corpus. The first class is ``unknown``.
    """

    classes: Sequence[str]
    keywords: Sequence[str]
    weights: DataFrame
    templates: DataFrame
    intercepts: Sequence[float]
    temperature: float = 1.0
    unknown_shift: float = 0.0


def fit_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_background_paragraphs: int = MAX_BACKGROUND_PARAGRAPHS,
) -> LicenseModel:
    """Fit on the notices and a hash-based sample of up to ``max_background_paragraphs`` corpus paragraphs.

    Corpus paragraphs that resemble no notice are labeled ``unknown``. With an empty corpus, only the built-in hard
    negatives are used for that class.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *sorted(notices)]
    texts_by_family = {**notices, UNKNOWN: HARD_NEGATIVES}
    seed_rows = [
        (label, family, text)
        for label, family in enumerate(classes)
        for text in texts_by_family[family]
    ]
    seeds = literal_table(
        spark, seed_rows, "label int, family string, text string"
    ).withColumn("words", _extract_words("text"))
    positives = seeds.filter(F.col("family") != UNKNOWN)
    templates = positives.groupBy("family").agg(
        F.collect_list(_distinct_bigrams(F.col("words"))).alias("templates")
    )
    ngrams = sorted(
        ngram
        for (ngram,) in positives.select(F.explode(_ngram_features(F.col("words"))))
        .distinct()
        .collect()
    )
    keywords = [
        ngram
        for ngram in ngrams
        if " " not in ngram and ngram not in STOP_WORDS and not ngram.isdigit()
    ]
    vocabulary = [
        ngram for ngram in ngrams if not set(ngram.split()).isdisjoint(keywords)
    ]

    background = _sample_background_paragraphs(
        docs, positives, max_background_paragraphs
    )
    all_examples = _augment_with_word_dropout(seeds).unionByName(background)
    # The training set is small, and a single sorted partition makes the fit deterministic.
    examples = checkpoint_table(
        all_examples.repartition(1).sortWithinPartitions("example"), "examples"
    )
    is_held_out = F.pmod("example", F.lit(_HELD_OUT_ONE_IN)) == 0
    weights, intercepts = _fit_logistic_regression(
        spark, examples.filter(~is_held_out), vocabulary
    )
    return _calibrate_model(
        LicenseModel(classes, keywords, weights, templates, intercepts),
        examples.filter(is_held_out),
    )


def classify_paragraphs(
    docs: DataFrame, model: LicenseModel, separator: str = PARAGRAPH_BREAK
) -> DataFrame:
    """Return ``doc_id``, ``paragraph`` (0-based), predicted ``family``, ``probability`` and ``template_share``.

    ``template_share`` is the fraction of a notice's bigrams found in the paragraph, for the family's best-matching
    notice. Texts are split into paragraphs on the ``separator`` pattern. Paragraphs classified as ``unknown`` are
    dropped, including those without a keyword, which have no features. Ties resolve to ``unknown`` first, then
    alphabetically. Duplicate rows are counted once.
    """
    exploded_paragraphs = F.posexplode(F.split("text", separator)).alias(
        "paragraph", "text"
    )
    has_keyword = F.exists(
        _extract_words("text"), lambda word: word.isin(*model.keywords)
    )
    paragraphs = (
        select_id_and_text(docs)
        .select("doc_id", exploded_paragraphs)
        .filter(has_keyword)
    )
    without_negations = paragraphs.withColumn(
        "words", _extract_words(F.regexp_replace("text", _DENIAL, " "))
    )
    logits = _with_logits(without_negations, ["doc_id", "paragraph"], model)
    probabilities = _calibrated_softmax(
        F.col("logits"), F.lit(model.temperature), F.lit(model.unknown_shift)
    )
    prediction = F.element_at(
        F.lit(model.classes),
        F.array_position("chances", F.array_max("chances")).cast("int"),
    )
    return (
        logits.withColumn("chances", probabilities)
        .withColumns({"family": prediction, "probability": F.array_max("chances")})
        .join(F.broadcast(model.templates), "family")
        .select(
            "doc_id",
            "paragraph",
            "family",
            "probability",
            _template_share().alias("template_share"),
        )
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_template_share: float = MIN_TEMPLATE_SHARE,
    separator: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Return one row per ``doc_id`` with its best confirmed notice, ``n_notices`` and all detected ``families``.

    License grants rank above rights-reserved notices, followed by highest template share and then earliest paragraph.
    The best notice is reported as ``license``, ``probability``, ``template_share`` and ``paragraph``.
    Documents without a notice, such as null or empty texts, get the license ``unknown`` and nulls for the other three.
    Rows with the same id are aggregated together, as are rows with a null id.
    """
    confirmed = classify_paragraphs(docs, model, separator).filter(
        (F.col("probability") >= min_probability)
        & (F.col("template_share") >= min_template_share)
    )
    is_grant = F.col("family") != RIGHTS_RESERVED_FAMILY
    notice = F.struct(
        is_grant,
        "template_share",
        -F.col("paragraph"),
        "paragraph",
        "probability",
        "family",
    )
    per_document = (
        select_id_and_text(docs)
        .select("doc_id")
        .unionByName(confirmed, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max(notice).alias("best"),
            F.count("family").alias("n_notices"),
            F.collect_set("family").alias("all"),
        )
    )
    return per_document.select(
        "doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("license"),
        "best.probability",
        "best.template_share",
        "best.paragraph",
        "n_notices",
        F.array_join(F.sort_array("all"), ",").alias("families"),
    )


def _extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _ngrams(words: Column, n: int) -> Column:
    """Return all word n-grams of length ``n`` as space-separated strings."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - n + 1, F.lit(0)))
    return F.transform(starts, lambda _, i: F.array_join(F.slice(words, i + 1, n), " "))


def _distinct_bigrams(words: Column) -> Column:
    return F.array_distinct(_ngrams(words, 2))


def _ngram_features(words: Column) -> Column:
    return F.array_distinct(F.concat(words, _ngrams(words, 2), _ngrams(words, 3)))


def _template_share() -> Column:
    def compute_overlap(template: Column) -> Column:
        return F.try_divide(
            F.size(F.array_intersect(template, "grams")), F.size(template)
        )

    return F.array_max(F.transform("templates", compute_overlap))


def _augment_with_word_dropout(seeds: DataFrame) -> DataFrame:
    """Generate variants of each seed text with some words dropped."""
    copies = seeds.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(_VARIANTS_PER_NOTICE)))
    )
    kept_words = F.filter(
        "words",
        lambda _, i: F.pmod(F.xxhash64("example", i), F.lit(_DROPPED_WORD_ONE_IN)) > 0,
    )
    return copies.withColumn("example", F.xxhash64("text", "copy")).select(
        "example", "label", kept_words.alias("words")
    )


def _sample_background_paragraphs(
    docs: DataFrame, notices: DataFrame, sample_size: int
) -> DataFrame:
    """Pick one paragraph per sampled document, excluding any that contain at least half of a notice's bigrams."""
    texts = select_id_and_text(docs)
    sampled_ids = sample_by_id(texts.select("doc_id"), sample_size)
    paragraphs = F.split(F.coalesce("text", F.lit("")), PARAGRAPH_BREAK)
    sample = checkpoint_table(
        texts.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .groupBy(F.xxhash64("doc_id").alias("example"))
        .agg(
            F.min(
                F.get(paragraphs, F.pmod(F.hash("doc_id"), F.size(paragraphs)))
            ).alias("text")
        )
        .select(
            "example", F.lit(0).alias("label"), _extract_words("text").alias("words")
        ),
        "background",
    )
    bigrams = _distinct_bigrams(F.col("words"))
    notice_bigrams = notices.select(
        "text", F.size(bigrams).alias("n_pairs"), F.explode(bigrams).alias("pair")
    )
    notice_matches = (
        sample.select("example", F.explode(bigrams).alias("pair"))
        .join(F.broadcast(notice_bigrams), "pair")
        .groupBy("example", "text", "n_pairs")
        .count()
        .filter(2 * F.col("count") >= F.col("n_pairs"))
    )
    return sample.join(notice_matches, "example", "left_anti")


def _fit_logistic_regression(
    spark: SparkSession, examples: DataFrame, vocabulary: list[str]
) -> tuple[DataFrame, list[float]]:
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="grams", outputCol="features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-3, standardization=False, maxIter=30
    )
    lr_model = estimator.fit(
        vectorizer.transform(
            examples.withColumn("grams", _ngram_features(F.col("words")))
        )
    )
    weight_rows = zip(
        vocabulary, lr_model.coefficientMatrix.toArray().T.tolist(), strict=True
    )
    weights = literal_table(spark, weight_rows, "gram string, weights array<double>")
    return weights, lr_model.interceptVector.toArray().tolist()


def _with_logits(
    paragraphs: DataFrame, key_cols: list[str], model: LicenseModel
) -> DataFrame:
    """Return each paragraph's ``logits`` and the ``grams`` it shares with the notices."""
    bigrams = model.templates.select(
        F.explode(F.flatten("templates")).alias("gram")
    ).distinct()
    ngram_lookup = F.broadcast(model.weights.join(bigrams, "gram", "full"))
    logits = [
        F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0)) + bias
        for i, bias in enumerate(model.intercepts)
    ]
    return (
        paragraphs.select(
            *key_cols, F.explode(_ngram_features(F.col("words"))).alias("gram")
        )
        .join(ngram_lookup, "gram")
        .dropDuplicates([*key_cols, "gram"])
        .groupBy(*key_cols)
        .agg(F.array(*logits).alias("logits"), F.collect_list("gram").alias("grams"))
    )


def _calibrated_softmax(
    logits: Column, temperature: Column, unknown_shift: Column
) -> Column:
    """Apply a temperature-scaled softmax after adding ``unknown_shift`` to the first logit."""

    def exponentiate(logit: Column, i: Column) -> Column:
        return F.exp(
            (logit - F.array_max(logits) + F.when(i == 0, unknown_shift).otherwise(0.0))
            / temperature
        )

    exps = F.transform(logits, exponentiate)
    return F.aggregate(
        exps,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(exps, lambda x: x / total),
    )


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Grid-search the temperature and unknown-class shift that minimize log loss on held-out examples."""
    grid = F.lit([list(params) for params in product(_TEMPERATURES, _UNKNOWN_SHIFTS)])
    probabilities = _calibrated_softmax(
        F.col("logits"), F.col("setting")[0], F.col("setting")[1]
    )
    (temperature, shift), _ = (
        _with_logits(held_out, ["example", "label"], model)
        .withColumn("setting", F.explode(grid))
        .groupBy("setting")
        .agg(F.avg(-F.log(F.get(probabilities, "label") + 1e-12)).alias("loss"))
        .orderBy("loss", "setting")
        .first()
    )
    return replace(model, temperature=temperature, unknown_shift=shift)
