"""Column expressions for submitted documents and recommended actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimwright import rules as R


def checklist() -> Column:
    return F.array(*[F.lit(d) for d in R.DOCUMENT_CHECKLIST])


def docs_list(docs: Column) -> Column:
    """Submitted documents joined with ', ' (NULL elements skipped), or 'None'."""
    return F.coalesce(F.nullif(F.array_join(docs, ", "), F.lit("")), F.lit("None"))


def missing_documents(docs: Column) -> Column:
    """Checklist documents not submitted, in checklist order, without repeats.

    ``array_except`` keeps the order of its first argument; a NULL list is
    treated as empty so that every checklist document is missing.
    """
    empty = F.array().cast("array<string>")
    return F.array_except(checklist(), F.coalesce(docs, empty))


def recommended_action(tier: Column, docs_text: Column, missing: Column) -> Column:
    """Fill the tier's action template with submitted and missing documents."""
    missing_text = F.array_join(missing, ", ")
    has_missing = F.size(missing) > 0
    submitted = F.concat(F.lit(" Documents submitted: "), docs_text, F.lit("."))
    missing_clause = F.when(
        has_missing, F.concat(F.lit(" Missing documents: "), missing_text, F.lit("."))
    ).otherwise(F.lit(""))
    low_ending = F.when(
        has_missing,
        F.concat(
            F.lit("However the following documents are missing: "),
            missing_text,
            F.lit(". Request from claimant before approving."),
        ),
    ).otherwise(F.lit(R.LOW_ENDING_COMPLETE))

    def template(name: str) -> Column:
        opening = F.lit(R.ACTION_OPENING[name])
        if name == R.LOW:
            return F.concat(opening, submitted, F.lit(" "), low_ending)
        return F.concat(opening, submitted, missing_clause, F.lit(" "), F.lit(R.ACTION_ENDING[name]))

    return (
        F.when(tier == R.CRITICAL, template(R.CRITICAL))
        .when(tier == R.HIGH, template(R.HIGH))
        .when(tier == R.MEDIUM, template(R.MEDIUM))
        .when(tier == R.LOW, template(R.LOW))
    )
