"""Check kinds and the classification of registered metrics.

Kinds keep the registry's French tokens so generated case ids stay stable
across engines: COMPLETUDE (completeness), UNICITE (key uniqueness),
INTEGRITE (referential integrity), TRACABILITE (documentation),
VALIDATION_METIER (business rule) and AUTRE (unknown).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.names import strip_ws

COMPLETENESS = "COMPLETUDE"
UNIQUENESS = "UNICITE"
INTEGRITY = "INTEGRITE"
DOCUMENTATION = "TRACABILITE"
BUSINESS_RULE = "VALIDATION_METIER"
OTHER = "AUTRE"

STRUCTURAL_KINDS = (COMPLETENESS, UNIQUENESS, INTEGRITY, DOCUMENTATION)

# Code used in display names for each kind when no metric code is known.
KIND_CODES = {
    COMPLETENESS: "EXH",
    UNIQUENESS: "UNI",
    INTEGRITY: "INT",
    DOCUMENTATION: "TRA",
    BUSINESS_RULE: "VAL_METIER",
}

# Classification tests, first match wins.  Each entry: kind, substrings of
# the lower-cased metric name, and exact upper-cased metric codes.
CLASSIFICATION_RULES = [
    (COMPLETENESS, ["compl"], ["EXH"]),
    (UNIQUENESS, ["unic"], ["UNI", "UNQ"]),
    (DOCUMENTATION, ["traç"], ["TRA"]),
    (INTEGRITY, ["intégr", "integr"], ["INT", "FK", "REF"]),
    (BUSINESS_RULE, ["validation"], ["VAL", "VAL_METIER", "VAL_FORMAT"]),
]


def classify_kind(name, code) -> Column:
    """Kind of a metric from its name and code (NULL read as '')."""
    name_c = F.col(name) if isinstance(name, str) else name
    code_c = F.col(code) if isinstance(code, str) else code
    n = F.coalesce(F.lower(strip_ws(name_c)), F.lit(""))
    c = F.coalesce(F.upper(strip_ws(code_c)), F.lit(""))
    expr = None
    for kind, fragments, codes in CLASSIFICATION_RULES:
        cond = c.isin(*codes)
        for frag in fragments:
            cond = cond | n.contains(frag)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit(OTHER))


def kind_code(kind) -> Column:
    """Default display code of a kind."""
    k = F.col(kind) if isinstance(kind, str) else kind
    mapping = F.create_map(*[F.lit(x) for pair in KIND_CODES.items() for x in pair])
    return F.try_element_at(mapping, k)
