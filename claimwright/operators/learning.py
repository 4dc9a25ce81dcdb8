"""Models learned from labelled claims: how likely a claim is fraud, or contradicts its narrative.

The first checks the hand-set rule weights against the investigators' labels.
The second learns from recorded model verdicts, to judge claims that have no
usable reply.  Claims are dealt into folds by a hash of their id.  Each fold is
scored by a model trained on the labelled claims of the other folds, so no
claim's probability depends on its own label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright import rules as R
from claimwright.operators.scoring import with_rules_only_score

FOLDS = 5
# How far the texts lean to another incident type, and how far beyond two steps of that.
LEANS = ["lean", "lean_to_other", "lean_far"]
INPUTS = [*[code for code, _, _ in R.STRUCTURED_RULES], "rules_score", "log_amount", "documents"]


def single_rows(claims: DataFrame) -> DataFrame:
    """The row of each claim id whose rows are all equal."""
    return claims.where("claim_id IS NOT NULL").dropDuplicates().groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.any_value(F.struct(*claims.columns)).alias("_row")
    ).where("_rows = 1").select("_row.*")


def fold() -> Column:
    return F.pmod(F.xxhash64("claim_id"), F.lit(FOLDS)).cast("int").alias("fold")


def claim_features(claims: DataFrame) -> DataFrame:
    """Per claim with one distinct row: its label, rules-only score and the model's inputs."""
    scored = with_rules_only_score(single_rows(claims))
    amount = F.greatest(F.coalesce("total_claim_amount_usd", F.lit(0.0)), F.lit(0.0))
    return scored.select(
        "claim_id", F.when(F.col("fraud_reported").isin("Y", "N"), F.col("fraud_reported")).alias("label"),
        F.col("_score").cast("double").alias("rules_score"),
        *[F.col(code).cast("double").alias(code) for code, _, _ in R.STRUCTURED_RULES],
        F.when(F.isnan(amount), 0.0).otherwise(F.log1p(F.least(amount, F.lit(1e12)))).alias("log_amount"),
        F.coalesce(F.array_size("submitted_docs"), F.lit(0)).cast("double").alias("documents"), fold(),
    )


def narrative_features(described: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per claim its verdict as a label and how far its texts speak for another type than the recorded one.

    ``described`` comes from :func:`claimwright.operators.consistency.described_types`,
    and ``verdicts`` are (claim_id, verdict).
    """
    lean = F.coalesce(F.log((F.col("other") + 1e-4) / (F.col("own") + 1e-4)), F.lit(0.0))
    label = F.when(F.col("verdict"), "Y").when(~F.col("verdict"), "N")
    beyond = [F.greatest(lean - step, F.lit(0.0)).alias(name) for name, step in zip(LEANS[1:], (0.0, 2.0))]
    return described.join(verdicts, "claim_id", "left").select("claim_id", "verdict", label.alias("label"), lean.alias(LEANS[0]), *beyond, fold())


def fit_model(labelled: DataFrame, inputs: list[str] = INPUTS) -> PipelineModel:
    """A regularised logistic regression on the inputs of claims labelled Y or N."""
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    regression = LogisticRegression(labelCol="is_yes", regParam=0.01, maxIter=50, tol=1e-7)
    rows = labelled.withColumn("is_yes", (F.col("label") == "Y").cast("double"))
    return Pipeline(stages=[assembler, regression]).fit(rows)


def with_probability(features: DataFrame, model: PipelineModel, name: str) -> DataFrame:
    """Add column ``name``: how likely the label is Y, as ``model`` sees it."""
    scored = model.transform(features).withColumn(name, vector_to_array("probability")[1])
    return scored.select(*features.columns, name)


def held_out_probabilities(features: DataFrame, inputs: list[str] = INPUTS, name: str = "fraud_probability") -> DataFrame:
    """Every claim scored by the model of the other folds.

    Where those hold no labels of both kinds there is nothing to learn from, and the
    probability is their share of Y, or one half without any label.
    """
    labels = {(r["fold"], r["label"]): r["n"] for r in
              features.where("label IS NOT NULL").groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = []
    for number in range(FOLDS):
        yes, no = (sum(n for (f, label), n in labels.items() if f != number and label == kind) for kind in "YN")
        rows = features.where(F.col("fold") == number)
        if yes and no:
            others = features.where((F.col("fold") != number) & F.col("label").isNotNull())
            parts.append(with_probability(rows, fit_model(others, inputs), name))
        else:
            parts.append(rows.withColumn(name, F.lit(yes / (yes + no) if yes + no else 0.5)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def threshold_report(scored: DataFrame, name: str) -> dict:
    """The threshold of ``name`` with the best balance of precision and recall on labelled claims.

    At least half of the claims above it must be labelled Y.  Thresholds are
    hundredths, so a hundred counts decide, however many claims there are.
    Without such a threshold nothing is flagged.
    """
    counts = {r["step"]: (r["yes"], r["all"]) for r in scored.where("label IS NOT NULL").groupBy(
        F.floor(F.col(name) * 100).cast("int").alias("step")).agg(
        F.count_if(F.col("label") == "Y").alias("yes"), F.count(F.lit(1)).alias("all")).collect()}
    total = sum(yes for yes, _ in counts.values())
    best = {"threshold": 1.01, "precision": None, "recall": 0.0 if total else None, "labelled": sum(n for _, n in counts.values())}
    hits = flagged = balance = 0
    for step in sorted(counts, reverse=True):
        hits, flagged = hits + counts[step][0], flagged + counts[step][1]
        if 2 * hits >= flagged and 2 * hits / (flagged + total) > balance:
            balance = 2 * hits / (flagged + total)
            best |= {"threshold": step / 100, "precision": hits / flagged, "recall": hits / total}
    return best


def area_under_roc(scored: DataFrame, column: str) -> float:
    """How well ``column`` ranks claims labelled Y above those labelled N."""
    rows = scored.where("label IS NOT NULL").select((F.col("label") == "Y").cast("double").alias("label"), column)
    return BinaryClassificationEvaluator(rawPredictionCol=column, numBins=0).evaluate(rows)
