"""Scoring the backlog with the narrative rule: prompts, model calls and replies.

A claim is scored from one model reply.  The reply is either a recorded
attempt (the ``model_replies`` log) or the answer of a live backend called
through an Arrow-batched pandas UDF, once per claim.  Only the consistency
flag and the notes of the reply are used: the model's own score and tier are
ignored, and the recommended action is built from the final tier.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright import rules as R
from claimwright.functions import documents as D
from claimwright.functions import scoring as S
from claimwright.functions.replies import with_parsed_reply
from claimwright.session import ship_package

PARSE_COLUMNS = [
    "attempt_id", "claim_id", "parsed", "recovered", "narrative_inconsistent", "initial_notes",
    "model_action", "reject_reason",
]

SCORE_COLUMNS = [
    "claim_id", "ai_fraud_score", "ai_triage_category", "processing_status", "ai_initial_notes",
    "ai_recommended_action", "ai_decision_path", "ai_model_used", "ai_prompt_version", "ai_processed_at",
]

PROMPT_VERSION = "cw1"


def distinct_attempts(replies: DataFrame) -> DataFrame:
    """One row per attempt id; attempts logged twice are verbatim copies."""
    return replies.dropDuplicates(["attempt_id"])


def parse_model_replies(replies: DataFrame) -> DataFrame:
    """Every distinct attempt with its parse outcome and, if unusable, why.

    Replies are parsed where they are read and verbatim copies are dropped
    afterwards; a copy parses to the same result.
    """
    parsed = with_parsed_reply(replies, "reply")
    return distinct_attempts(parsed.select(*PARSE_COLUMNS, "model", "prompt_version", "requested_at"))


def reply_quality_by_model(parsed: DataFrame) -> DataFrame:
    """Per model and prompt version: how many attempts parsed, recovered or failed."""
    reason = F.col("reject_reason")
    usable = reason.isNull()
    return parsed.groupBy("model", "prompt_version").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("parsed") & ~F.col("recovered")).alias("parsed_direct"),
        F.count_if(F.col("recovered")).alias("recovered"),
        F.count_if(reason == "unparsed").alias("unparsed"),
        F.count_if(reason == "flag_not_boolean").alias("flag_not_boolean"),
        F.count_if(reason.isin("notes_too_long", "action_too_long")).alias("too_long"),
        F.count_if(usable).alias("usable"),
        F.count_if(usable & F.col("narrative_inconsistent")).alias("flagged"),
        F.count_distinct("claim_id").alias("claims"),
    ).select(
        "model", "prompt_version",
        *[F.col(c).cast("bigint") for c in
          ["attempts", "parsed_direct", "recovered", "unparsed", "flag_not_boolean", "too_long", "usable",
           "flagged", "claims"]],
    )


def first_attempts(parsed: DataFrame) -> DataFrame:
    """Each claim's attempt with the smallest attempt id, with its parse outcome."""
    fields = [c for c in parsed.columns if c != "claim_id"]
    picked = parsed.groupBy("claim_id").agg(F.min_by(F.struct(*fields), F.col("attempt_id")).alias("_a"))
    return picked.select("claim_id", "_a.*")


def first_replies(replies: DataFrame, claims: DataFrame | None = None) -> DataFrame:
    """Like :func:`first_attempts`, but chosen before parsing, so one reply per claim is parsed.

    With ``claims`` given, only the replies to those claims are read.
    """
    if claims is not None:
        replies = replies.join(claims.select("claim_id"), "claim_id", "left_semi")
    fields = [c for c in replies.columns if c != "claim_id"]
    picked = replies.groupBy("claim_id").agg(F.min_by(F.struct(*fields), F.col("attempt_id")).alias("_a"))
    parsed = with_parsed_reply(picked.select("claim_id", "_a.*"), "reply")
    return parsed.select(*PARSE_COLUMNS, "model", "prompt_version", "requested_at")


def decision_path(score: Column, tier: Column, flags: dict[str, Column], model: Column,
                  prompt_version: Column) -> Column:
    """Audit record as JSON text: score, tier, the six rules with weight and flag."""
    entries = [
        F.struct(F.lit(label).alias("rule"), F.lit(weight).cast(S.SCORE_TYPE).alias("weight"),
                 flags[code].alias("fired"))
        for code, label, weight in R.RULES
    ]
    record = F.struct(
        score.alias("fraud_score"), tier.alias("triage_category"), F.array(*entries).alias("rules_fired"),
        model.alias("model_used"), prompt_version.alias("prompt_version"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})


def score_rows(rows: DataFrame, narrative_flag: Column, notes: Column, model: Column,
               prompt_version: Column, now: dt.datetime, carry: list | None = None,
               model_action: Column | None = None) -> DataFrame:
    """Score claims rows with the six rules; the narrative flag comes from a reply.

    The recommended action is the final tier's template filled with the
    claim's documents.  With ``model_action`` given, the model's own action
    text is stored instead; it was written for the model's own tier, which
    scoring discards, so it may disagree with the final tier.
    """
    flagged = S.with_rule_flags(rows).withColumn("r6", F.coalesce(narrative_flag, F.lit(False)))
    scored = flagged.withColumn("_score", S.final_score("r6")).withColumn(
        "_tier", S.triage_tier(F.col("_score"), F.col("total_claim_amount_usd"))
    )
    flags = {code: F.col(code) for code, _, _ in R.RULES}
    docs = F.col("submitted_docs")
    return scored.select(
        "claim_id",
        F.col("_score").cast("double").alias("ai_fraud_score"),
        F.col("_tier").alias("ai_triage_category"),
        S.routed_status(F.col("_tier")).alias("processing_status"),
        notes.alias("ai_initial_notes"),
        (model_action if model_action is not None
         else D.recommended_action(F.col("_tier"), D.docs_list(docs), D.missing_documents(docs))).alias(
            "ai_recommended_action"
        ),
        decision_path(F.col("_score"), F.col("_tier"), flags, model, prompt_version).alias("ai_decision_path"),
        model.alias("ai_model_used"),
        prompt_version.alias("ai_prompt_version"),
        F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz").alias("ai_processed_at"),
        *(carry or []),
    )


ATTEMPT_COLUMNS = ["attempt_id", "model", "prompt_version", "reject_reason"]


ACTION_SOURCES = ("template", "model")


def score_with_attempts(backlog: DataFrame, attempts: DataFrame, now: dt.datetime,
                        carry: list | None = None, action_source: str = "template") -> DataFrame:
    """Outcome of offering each backlog claim one attempt: its score or why not.

    ``attempts`` has one row per claim_id with the parse columns, model and
    prompt_version.  Every joined claim gets one row with the score columns,
    the ``carry`` columns and the attempt's id, model, prompt version and
    ``reject_reason``; rows with a reason are not scored and their score
    columns are to be ignored.  A claim with no attempt gives no row.
    ``action_source`` "template" builds the action from the final tier,
    "model" keeps the reply's own action text.
    """
    if action_source not in ACTION_SOURCES:
        raise ValueError(f"action_source must be one of {ACTION_SOURCES}")
    joined = backlog.join(attempts, "claim_id")
    return score_rows(
        joined, F.col("narrative_inconsistent"), F.col("initial_notes"), F.col("model"),
        F.col("prompt_version"), now, [*(carry or []), *ATTEMPT_COLUMNS],
        F.col("model_action") if action_source == "model" else None,
    )


def scored_outcomes(outcomes: DataFrame, carry: list[str] | None = None) -> DataFrame:
    return outcomes.where(F.col("reject_reason").isNull()).select(*SCORE_COLUMNS, *(carry or []))


def rejected_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("reject_reason").isNotNull()).select("claim_id", *ATTEMPT_COLUMNS)


def score_rules_only(backlog: DataFrame, now: dt.datetime) -> DataFrame:
    """Score backlog claims without a model: rule 6 not fired, notes NULL."""
    return score_rows(
        backlog, F.lit(False), F.lit(None).cast("string"), F.lit(R.RULES_ONLY_MODEL),
        F.lit(None).cast("string"), now,
    )


# ---------------------------------------------------------------------------
# Prompts and live model calls


def _text(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit("N/A"))


def _flag_line(code: str, label: str) -> Column:
    return F.concat(
        F.lit(f"- {label}: "), F.when(F.col(code), F.lit("FIRED")).otherwise(F.lit("NOT FIRED")), F.lit("\n")
    )


PROMPT_PREAMBLE = (
    "You review auto-insurance claims for signs of fraud. Answer with one JSON object and nothing else.\n"
)
PROMPT_TASKS = (
    "Tasks:\n"
    "1. Decide whether the narrative or the police report clearly contradicts the incident type. "
    "Answer false when the texts are missing or the contradiction is uncertain.\n"
    "2. Give your own fraud score from 0 to 1.\n"
    "3. Give your own triage category.\n"
    "4. Write three to four sentences summarising the claim from the two texts, with the incident "
    "type, severity and claimed amount.\n"
    "5. Recommend the next action.\n"
    "Reply keys: narrative_inconsistent (boolean), fraud_score (number), triage_category (string), "
    "ai_initial_notes (string), ai_recommended_action (string).\n"
)


def build_prompts(backlog: DataFrame) -> DataFrame:
    """One scoring prompt per claim with facts, texts, documents and fired rules."""
    flagged = S.with_rule_flags(backlog).withColumn("_partial", S.partial_score())
    amount = F.coalesce(F.col("total_claim_amount_usd").cast("decimal(18,2)").cast("string"), F.lit("N/A"))
    vehicle = F.concat_ws(" ", *[F.col(c).cast("string") for c in ["auto_year", "auto_make", "auto_model"]])
    prompt = F.concat(
        F.lit(PROMPT_PREAMBLE),
        F.lit("Claim ID: "), F.coalesce(F.col("claim_id"), F.lit("")), F.lit("\n"),
        F.lit("Claimant: "), _text("claimant_name"), F.lit("\n"),
        F.lit("Incident type: "), _text("incident_type"), F.lit("\n"),
        F.lit("Collision type: "), _text("collision_type"), F.lit("\n"),
        F.lit("Severity: "), _text("incident_severity"), F.lit("\n"),
        F.lit("Incident date: "), F.coalesce(F.date_format("incident_date", "yyyy-MM-dd"), F.lit("N/A")), F.lit("\n"),
        F.lit("Incident hour: "), _text("incident_hour_of_the_day"), F.lit("\n"),
        F.lit("Claimed amount (USD): "), amount, F.lit("\n"),
        F.lit("Bodily injuries: "), _text("bodily_injuries"), F.lit("\n"),
        F.lit("Witnesses: "), _text("witnesses"), F.lit("\n"),
        F.lit("Police report available: "), _text("police_report_available"), F.lit("\n"),
        F.lit("Authorities contacted: "), _text("authorities_contacted"), F.lit("\n"),
        F.lit("Vehicles involved: "), _text("number_of_vehicles_involved"), F.lit("\n"),
        F.lit("Vehicle: "), vehicle, F.lit("\n"),
        F.lit("Documents submitted: "), D.docs_list(F.col("submitted_docs")), F.lit("\n"),
        F.lit("Narrative: "), F.coalesce(F.col("claim_narrative"), F.lit("No narrative provided.")), F.lit("\n"),
        F.lit("Police report: "), F.coalesce(F.col("police_report_text"), F.lit("No police report text available.")),
        F.lit("\n"),
        F.lit("Structured rules:\n"),
        *[_flag_line(code, label) for code, label, _ in R.STRUCTURED_RULES],
        F.lit("Partial score: "), F.col("_partial").cast("string"), F.lit("\n"),
        F.lit(PROMPT_TASKS),
    )
    return flagged.select("claim_id", prompt.alias("prompt"))


Backend = Callable[[list[str]], list[str]]
BackendFactory = Callable[[], Backend]


def batch_complete(prompts: DataFrame, backend_factory: BackendFactory, model: str,
                   prompt_version: str = PROMPT_VERSION, batch_size: int = 32) -> DataFrame:
    """Send each prompt to the backend once and keep the trimmed reply.

    The backend factory is opened once per task; it returns a callable from a
    list of prompts to a list of replies.  The UDF is marked nondeterministic so
    that Spark evaluates it exactly once per row within a plan; callers should
    write the replies out in one action and read everything else from there.
    A backend that returns more or fewer replies than prompts raises an error.
    """

    @F.pandas_udf("string")
    def complete(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        call = backend_factory()
        for prompts_batch in batches:
            texts = prompts_batch.tolist()
            replies: list[str | None] = [None] * len(texts)
            todo = [i for i, t in enumerate(texts) if t is not None]
            for start in range(0, len(todo), batch_size):
                chunk = todo[start:start + batch_size]
                for i, reply in zip(chunk, call([texts[i] for i in chunk]), strict=True):
                    replies[i] = None if reply is None else reply.strip(" ")
            yield pd.Series(replies, dtype="object")

    ship_package(prompts.sparkSession)
    udf = complete.asNondeterministic()
    return prompts.select(
        "claim_id", F.lit(model).alias("model"), F.lit(prompt_version).alias("prompt_version"),
        F.localtimestamp().alias("requested_at"), udf(F.col("prompt")).alias("reply"),
    )


def _prompt_field(prompt: str, label: str) -> str:
    marker = f"\n{label}: "
    start = prompt.find(marker)
    if start < 0:
        return ""
    start += len(marker)
    end = prompt.find("\n", start)
    return prompt[start:] if end < 0 else prompt[start:end]


def _narrative(prompt: str) -> str:
    """The whole narrative block of a prompt, across lines."""
    start = prompt.find("\nNarrative: ")
    if start < 0:
        return ""
    start += len("\nNarrative: ")
    rules_at = prompt.rfind("\nStructured rules:\n")
    end = prompt.rfind("\nPolice report: ", start, rules_at if rules_at >= 0 else len(prompt))
    return prompt[start:end] if end >= 0 else prompt[start:]


class KeywordBackend:
    """An offline stand-in for a language model, for dry runs without a model.

    It reads only the prompt: the narrative counts as inconsistent when it
    exists and never mentions the incident type; the notes state type and
    severity.  It always proposes score 0.99 and the Critical tier, which
    scoring ignores by design.
    """

    def __call__(self, prompts: list[str]) -> list[str]:
        import json

        out = []
        for p in prompts:
            kind = _prompt_field(p, "Incident type")
            severity = _prompt_field(p, "Severity")
            narrative = _narrative(p)
            has_text = narrative not in ("", "No narrative provided.")
            flag = has_text and kind.lower() not in narrative.lower()
            out.append(json.dumps({
                "narrative_inconsistent": flag, "fraud_score": 0.99, "triage_category": R.CRITICAL,
                "ai_initial_notes": f"{kind}; {severity}.", "ai_recommended_action": "See notes.",
            }))
        return out


def keyword_backend() -> Backend:
    return KeywordBackend()
