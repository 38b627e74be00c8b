"""Row-level rules shared by the detailed checks and the overall report, as SQL expressions over typed rows."""

from __future__ import annotations

from stakebook.functions.filings import EXACT_DECIMAL_TYPE
from stakebook.schemas import Field

VOTING_APPLIES = (
    "upper(sshprnamttype) = 'SH' AND putcall IS NULL AND sshprnamt IS NOT NULL"
)
VOTING_TOTAL = " + ".join(
    f"CAST(coalesce(votingauth_{kind}, 0) AS {EXACT_DECIMAL_TYPE})"
    for kind in ["sole", "shared", "none"]
)

# Allow a 1% tolerance between total voting authority and the share count.
VOTING_FAILS = f"100 * abs({VOTING_TOTAL} - sshprnamt) > abs(CAST(sshprnamt AS {EXACT_DECIMAL_TYPE}))"


def missing_sql(field: Field) -> str:
    return f"{field.name} IS NULL" if field.required else "false"


def too_long_sql(field: Field) -> str:
    return f"length({field.name}) > {field.max_length}" if field.max_length else "false"


def off_list_sql(field: Field) -> str:
    return (
        f"{field.name} NOT IN ({', '.join(map(repr, field.allowed))})"
        if field.allowed
        else "false"
    )
