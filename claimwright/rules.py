"""Scoring policy as plain data: rules, weights, tiers, routing and templates.

These values define the claims scoring policy.  They are kept together here so
that a policy change is a data change; the expressions that apply them live in
:mod:`claimwright.functions.scoring` and :mod:`claimwright.functions.documents`.
"""

from __future__ import annotations

from decimal import Decimal

# Fraud rules in audit order: code, label stored in the decision path, weight.
# Rules r1-r5 look at the claim row; r6 is the language-model judgement that the
# narrative or police report contradicts the incident type.  Weights sum to 1.00.
RULES: list[tuple[str, str, Decimal]] = [
    ("r1", "Police report not available", Decimal("0.25")),
    ("r2", "Zero witnesses", Decimal("0.15")),
    ("r3", "High claim amount", Decimal("0.20")),
    ("r4", "No injuries but ambulance called", Decimal("0.15")),
    ("r5", "Odd hour incident", Decimal("0.10")),
    ("r6", "Narrative inconsistent", Decimal("0.15")),
]
STRUCTURED_RULES = RULES[:5]
NARRATIVE_RULE = RULES[5]

# Values of police_report_available that count as "no report" for r1.
MISSING_POLICE_REPORT_VALUES = ["NO", "?"]
# r3 fires strictly above this amount.
HIGH_AMOUNT_USD = 70000
# r5 fires for incident hours in this inclusive range.
ODD_HOURS = (0, 5)
# r4: authorities value that marks an ambulance call.
AMBULANCE = "Ambulance"

# Triage tiers, highest first; first match wins.
CRITICAL = "Critical_Fraud_Suspected"
HIGH = "High_Escalate"
MEDIUM = "Medium_Needs_Review"
LOW = "Low_Standard_Review"
TIERS = [CRITICAL, HIGH, MEDIUM, LOW]

# Tier thresholds: score cut-offs and the amount bands that raise a tier.
CRITICAL_MIN_SCORE = Decimal("0.80")
HIGH_MIN_SCORE = Decimal("0.60")
MEDIUM_MIN_SCORE = Decimal("0.30")
MEDIUM_AMOUNT_BAND = (25000, 70000)

# Processing status each tier routes a claim to.
TIER_STATUS = {
    LOW: "Pending_Approval",
    MEDIUM: "Under_Review",
    HIGH: "Escalated",
    CRITICAL: "Fraud_Investigation",
}

# Status of a claim that has been submitted but not yet scored.
PENDING = "Pending"

# Key documents an adjuster expects, in checklist order.
DOCUMENT_CHECKLIST = [
    "Police_Report.pdf",
    "Repair_Estimate.pdf",
    "Medical_Bills.pdf",
    "Witness_Statement.pdf",
    "Damage_Photos.jpg",
    "Vehicle_Registration.pdf",
    "Drivers_License.pdf",
    "Third_Party_Statement.pdf",
]

# Recommended-action templates: opening sentence and closing sentence per tier.
ACTION_OPENING = {
    LOW: "Claim looks good for processing.",
    MEDIUM: "Additional review needed.",
    HIGH: "Escalation required.",
    CRITICAL: "Fraud suspected.",
}
ACTION_ENDING = {
    MEDIUM: "Schedule adjuster review call with claimant.",
    HIGH: "Escalate to senior adjuster. Do not process until fully reviewed.",
    CRITICAL: "Flag for Special Investigations Unit immediately. Suspend all claim processing.",
}
LOW_ENDING_COMPLETE = "All key documents are present. Recommend approval subject to adjuster review."
LOW_ENDING_MISSING = (
    "However the following documents are missing: {missing}. Request from claimant before approving."
)

# Decisions an adjuster may record.
DECISIONS = [
    "Approve",
    "Reject",
    "Escalate_To_Senior_Adjuster",
    "Refer_To_Special_Investigations_Unit",
]

# Model name recorded when a claim is scored without any language model.
RULES_ONLY_MODEL = "rules-only"
