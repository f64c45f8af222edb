"""Licence detection with a trained paragraph classifier. All executor-side work runs in the JVM.

A multinomial logistic regression on word unigrams and bigrams classifies each paragraph as a licence
family or *unknown*. It is trained on augmented copies of the notices, with corpus paragraphs as
negative examples. A prediction is confirmed by the paragraph's similarity to that family's notices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    exists,
    exp,
    explode,
    floor,
    inline,
    lit,
    log,
    lower,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from delaylens.llm.expressions import nested_literal, bind_once
from delaylens.llm.licence_notices import NOTICES
from delaylens.schemas import require_columns
from delaylens.storage.scratch import materialize

UNKNOWN = "unknown"
PARAGRAPH_BREAK = r"\n"
MAX_BACKGROUND_DOCUMENTS = 2_000
MIN_SIMILARITY = 0.7

_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
_COMMON_WORD_SHARE = 0.002
_MIN_COMMON_WORD_COUNT = 3
_VARIANTS_PER_NOTICE = 60
_CALIBRATION_MODULUS = 5


@dataclass(frozen=True)
class LicenceModel:
    """Per-n-gram class weights, ordered as unknown then ``families``. Model size depends only on the notices.

    Every n-gram contains one of the ``cue_words``, so a paragraph with no cue words has no features.
    """

    families: Sequence[str]
    cue_words: Sequence[str]
    weights: Mapping[str, Sequence[float]]
    intercepts: Sequence[float]
    calibration: tuple[float, float]
    templates: Mapping[str, Sequence[Sequence[str]]]


def fit_licence_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    *,
    paragraph_break: str = PARAGRAPH_BREAK,
    max_documents: int = MAX_BACKGROUND_DOCUMENTS,
) -> LicenceModel:
    """Fit the model on ``notices`` and one paragraph from each of up to ``max_documents`` hash-sampled documents.

    Words that are common in those paragraphs are excluded from the cue words. A fifth of the examples is
    held out to calibrate the probability of unknown. If ``docs`` is empty, only the notices are used.
    """
    templates = _build_templates(docs.sparkSession, notices)
    templates_by_family = dict(
        templates.groupBy("family").agg(sort_array(collect_list("pairs"))).collect()
    )
    background = materialize(
        _sample_background(docs, paragraph_break, max_documents, templates_by_family)
    )
    cue_words, vocabulary = _build_vocabulary(templates, background)
    families = sorted(templates_by_family)

    examples = _build_training_examples(templates, background).select(
        (array_position(lit([UNKNOWN, *families]), col("family")) - 1).alias("label"),
        _ngrams(col("words")).alias("grams"),
        (pmod("draw", lit(_CALIBRATION_MODULUS)) == 0).alias("kept_back"),
    )
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    ).transform(examples)
    vectors = materialize(vectors.drop("grams").coalesce(2))
    classifier = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    )
    classifier = classifier.fit(vectors.filter("NOT kept_back"))

    margins = classifier.transform(vectors.filter("kept_back")).select(
        (col("label") > 0).cast("double").alias("label"),
        array_to_vector(
            array(_licence_log_odds(vector_to_array("rawPrediction")))
        ).alias("features"),
    )
    platt = LogisticRegression(regParam=1e-3, maxIter=20).fit(margins)
    return LicenceModel(
        families,
        cue_words,
        dict(zip(vocabulary, classifier.coefficientMatrix.toArray().T.tolist())),
        classifier.interceptVector.toArray().tolist(),
        (float(platt.coefficients[0]), platt.intercept),
        templates_by_family,
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    *,
    paragraph_break: str = PARAGRAPH_BREAK,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted confirmed ``licences``, the most probable as ``licence``, and ``findings``.

    A finding is a ``paragraph`` (zero-based index) that is more likely a licence than unknown. It includes
    the ``family``, that family's ``probability``, the ``similarity`` (the highest fraction of a notice's bigrams
    found in the paragraph) and a ``confirmed`` flag for reaching ``min_similarity``. Ties are broken by family name.
    Null and empty texts have no findings and licence unknown. Rows are scored independently, without a shuffle.
    """

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        def build_finding(words: Column) -> Column:
            has_features = exists(words, lambda word: word.isin(model.cue_words))
            return when(
                has_features, _classify(model, words).withField("paragraph", index)
            )

        return bind_once(_tokenize(paragraph), build_finding)

    predictions = transform(
        split(coalesce("text", lit("")), paragraph_break), classify_paragraph
    )
    findings = transform(
        F.filter(predictions, lambda prediction: prediction["unknown"] < 0.5),
        lambda finding: finding.dropFields("unknown").withField(
            "confirmed", finding["similarity"] >= min_similarity
        ),
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    top_finding = array_min(
        transform(
            confirmed, lambda x: struct(-x["probability"], x["family"].alias("family"))
        )
    )
    scanned = require_columns(docs, ("doc_id", "text"), "documents").select(
        "doc_id", findings.alias("findings")
    )
    return scanned.select(
        "doc_id",
        coalesce(top_finding["family"], lit(UNKNOWN)).alias("licence"),
        sort_array(array_distinct(confirmed["family"])).alias("licences"),
        "findings",
    )


def _classify(model: LicenceModel, words: Column) -> Column:
    """Return the predicted ``family``, its ``probability`` and ``similarity``, and the probability of ``unknown``."""
    weights = nested_literal(model.weights, "map<string, array<double>>")
    templates = nested_literal(model.templates, "map<string, array<array<string>>>")
    slope, intercept = model.calibration

    def build_prediction(logits: Column) -> Column:
        family_logits = F.slice(logits, 2, len(model.families))
        max_logit = array_max(family_logits)
        family = element_at(
            lit(model.families), array_position(family_logits, max_logit).cast("int")
        )
        unknown_prob = 1 / (1 + exp(slope * _licence_log_odds(logits) + intercept))
        return struct(
            family.alias("family"),
            ((1 - unknown_prob) * exp(max_logit - _log_sum_exp(family_logits))).alias(
                "probability"
            ),
            _similarity(words, templates[family]).alias("similarity"),
            unknown_prob.alias("unknown"),
        )

    features = array_distinct(
        F.filter(_ngrams(words), lambda ngram: ngram.isin(list(model.weights)))
    )
    logits = aggregate(
        features,
        lit(model.intercepts),
        lambda acc, ngram: zip_with(acc, weights[ngram], lambda a, b: a + b),
    )
    return bind_once(logits, build_prediction)


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> DataFrame:
    rows = [
        {"family": family, "notice": notice}
        for family, texts in notices.items()
        for notice in texts
    ]
    notices_df = spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, "array<struct<family: string, notice: string>>"))
    )
    return notices_df.withColumn("words", _tokenize(col("notice"))).withColumn(
        "pairs", _pairs(col("words"))
    )


def _sample_background(
    docs: DataFrame, paragraph_break: str, max_documents: int, templates: Mapping
) -> DataFrame:
    """Sample paragraphs by hash and return the ``words`` of those not similar to any notice."""
    hashed_docs = docs.select(xxhash64("doc_id").alias("draw"), "text")
    hash_cutoff = (
        hashed_docs.select("draw")
        .orderBy("draw")
        .limit(max_documents)
        .agg(F.max("draw"))
        .first()[0]
    )
    hashed_docs = hashed_docs.filter(col("draw") <= lit(hash_cutoff)).dropna()
    paragraphs = split("text", paragraph_break)
    sampled = hashed_docs.select(
        "draw", _tokenize(paragraphs[pmod("draw", size(paragraphs))]).alias("words")
    )
    all_templates = nested_literal(
        [bigrams for family in templates.values() for bigrams in family],
        "array<array<string>>",
    )
    capped_sample = sampled.orderBy("draw", "words").limit(max_documents)
    return capped_sample.filter(
        _similarity(col("words"), all_templates) < MIN_SIMILARITY / 2
    )


def _build_vocabulary(
    templates: DataFrame, background: DataFrame
) -> tuple[list[str], list[str]]:
    """Return the cue words (notice words that are rare in the corpus) and the notice n-grams containing one."""
    ngrams = sorted(
        ngram
        for (ngram,) in templates.select(explode(_ngrams(col("words"))))
        .distinct()
        .collect()
    )
    occurrences = background.select(
        explode(
            array_intersect("words", nested_literal(ngrams, "array<string>"))
        ).alias("word")
    )
    common_threshold = max(
        _MIN_COMMON_WORD_COUNT, _COMMON_WORD_SHARE * background.count()
    )
    common_words = {
        word
        for word, count in occurrences.groupBy("word").count().collect()
        if count >= common_threshold
    }
    for (words,) in templates.select("words").collect():
        if common_words.issuperset(words):
            common_words.discard(max(words, key=len, default=None))
    vocabulary = [
        ngram for ngram in ngrams if not common_words.issuperset(ngram.split())
    ]
    return [ngram for ngram in vocabulary if " " not in ngram], vocabulary


def _build_training_examples(templates: DataFrame, background: DataFrame) -> DataFrame:
    """Build positives (notices with up to 20% of words dropped) and negatives (1-2 word fragments, background)."""
    variants = templates.withColumn(
        "variant", explode(sequence(lit(1), lit(_VARIANTS_PER_NOTICE)))
    )
    variants = variants.withColumn("draw", xxhash64("notice", "variant"))
    n_words = size("words")
    start = pmod(xxhash64("draw"), n_words)
    n_dropped = pmod("variant", floor(n_words / 5) + 1)
    augmented = F.filter(
        "words", lambda _, index: (index < start) | (index >= start + n_dropped)
    )
    fragment = F.slice(
        "words",
        (start + 1).cast("int"),
        when(n_words > 3, 1 + col("variant") % 2).otherwise(1),
    )
    return (
        variants.select("draw", "family", augmented.alias("words"))
        .union(variants.select("draw", lit(UNKNOWN), fragment))
        .union(background.select("draw", lit(UNKNOWN), "words"))
    )


def _tokenize(text: Column) -> Column:
    return array_remove(split(lower(text), _NON_WORD_PATTERN), "")


def _pairs(words: Column) -> Column:
    bigrams = zip_with(
        words,
        F.slice(words, 2, size(words)),
        lambda left, right: concat(left, lit(" "), right),
    )
    return array_distinct(array_compact(bigrams))


def _ngrams(words: Column) -> Column:
    return concat(words, _pairs(words))


def _similarity(words: Column, templates: Column) -> Column:
    def max_containment(bigrams: Column) -> Column:
        scores = transform(
            templates,
            lambda template: try_divide(
                size(array_intersect(bigrams, template)), size(template)
            ),
        )
        return coalesce(array_max(scores), lit(0.0))

    return bind_once(_pairs(words), max_containment)


def _log_sum_exp(logits: Column) -> Column:
    def shifted_log_sum_exp(max_logit: Column) -> Column:
        return max_logit + log(
            aggregate(logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit))
        )

    return bind_once(array_max(logits), shifted_log_sum_exp)


def _licence_log_odds(logits: Column) -> Column:
    """Return the log odds of any licence family versus unknown."""
    return _log_sum_exp(F.slice(logits, 2, size(logits))) - logits[0]
