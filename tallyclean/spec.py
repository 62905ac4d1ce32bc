"""Column roles and fixed values of the returns layout.

Everything that names a column or a constant lives here, so the operators work
on any count table that follows the same roles.
"""

from __future__ import annotations

from dataclasses import dataclass

# Identity and name columns of one return.
ROW_ID = "row_id"
REGION = "region"
PROVINCE = "province"
TOWN = "town"
NAMES = (REGION, PROVINCE, TOWN)

# The nine count columns, in file order.
ELECTORS = "electors"
ELECTORS_M = "electors_m"
VOTERS = "voters"
VOTERS_M = "voters_m"
VOTES_YES = "votes_yes"
VOTES_NO = "votes_no"
VOTES_BLANK = "votes_blank"
VOTES_INVALID = "votes_invalid"
VOTES_CONTESTED = "votes_contested"
COUNTS = (
    ELECTORS,
    ELECTORS_M,
    VOTERS,
    VOTERS_M,
    VOTES_YES,
    VOTES_NO,
    VOTES_BLANK,
    VOTES_INVALID,
    VOTES_CONTESTED,
)
# The twelve fields of a returns line, in file order.
FIELDS = NAMES + COUNTS

# Cells known to hold junk; they must be plain digits.
GUARDED = (ELECTORS, ELECTORS_M, VOTERS)
# The five ballot columns whose sum must equal the voters (the checksum).
BALLOTS = (VOTES_YES, VOTES_NO, VOTES_BLANK, VOTES_INVALID, VOTES_CONTESTED)
# A zero in any of these makes a return implausible.
NON_ZERO = (VOTERS, VOTERS_M, VOTES_YES, VOTES_NO)
# Unguarded counts: all counts but the guarded ones.
UNGUARDED = tuple(c for c in COUNTS if c not in GUARDED)


@dataclass(frozen=True)
class RegionRules:
    """How region names are checked against the official list."""

    fallback: str = "SERRANIA"  # every unknown region is renamed to this one
    hand_added: tuple[str, ...] = ("VAL D'ORSA",)  # occurs in the data, missing from the registry
    misspelling: str = "SERANIA"  # the one misspelling the strict job knows without a registry


REGION_RULES = RegionRules()

# Header token of the returns files; the strict reader drops every line holding it.
HEADER_TOKEN = "ELETTORI"
# Cell texts that a delimited read takes as missing (besides the empty cell).
NA_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "None", "#N/A", "<NA>")

# Report columns (all ratios are fractions of region sums).
REPORT_COLUMNS = (
    "region",
    "electors_m",
    "electors_f",
    "electors",
    "turnout",
    "yes_share",
    "no_share",
    "blank_share",
    "invalid_share",
    "contested_share",
)
# Display headers of the report file, one per report column, in the same order.
REPORT_HEADERS = (
    "Regione",
    "Elettori Maschi",
    "Elettori Femmine",
    "Elettori Totali",
    "Percentuali votanti",
    "Percentuali voti si",
    "Percentuali voti no",
    "Percentuale schede bianche",
    "Percentuale schede non valide",
    "Percentuale schede contestate",
)
# Declared schema of the headerless report part files.
REPORT_DDL = (
    "region string, electors_m bigint, electors_f bigint, electors bigint, "
    "turnout double, yes_share double, no_share double, blank_share double, "
    "invalid_share double, contested_share double"
)

# Row statuses, in the order the rules apply.  Recovery depends on the order.
UNKNOWN_REGION = "unknown_region"
BLANK_TOWN = "blank_town"
DIRTY = "dirty"
MISSING = "missing"
CHECKSUM = "checksum"
ZERO = "zero"
CLEAN = "clean"

# Screens of the profiling pass.
OUTLIER_BOUNDS = {"votes_no_above": 900_000, "voters_m_below": 10, "contested_above": 15}

# Recovery is worth a second report when at least this share of rows was lost.
MIN_LOSS = 0.0001
