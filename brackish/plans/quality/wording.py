"""Parse field comments clause by clause to conservatively flag suspect sensors.

Each word is replaced by a one-letter token for its class, so each clause becomes a short token
string: "pH pen not working" becomes `HF`. The vocabulary is fixed. An unknown word might name
another sensor or negate praise, so a single one marks the comment as unclear and flags every
sensor. A sensor named in a comment is cleared only by a clause that contains nothing but praise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    exists,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
    zip_with,
)

PRAISE = "praise"
FAULT = "fault"
MENTION = "mention"
REMARK = "remark"
UNCLEAR = "unclear"

# Sensor token for each measure.
_SENSOR_LETTERS = {"TEMP": "T", "DO": "O", "PH": "H", "SAL": "S"}
_EQUIPMENT_PATTERN = (
    r"(?:cable|cell|electrode|instrument|kit|meter|pen|probe|reading|sensor|value)s?"
)

# Regex for each token class. Order matters: phrases must match before the words they contain.
_TOKEN_PATTERNS = {
    # Positive terms and fault terms
    "G": r"no (?:problems?|trouble|issues?)|not (?:broken|faulty)|fine|ok|okay|good|normal|working",
    "F": (
        r"no spare|acting up|out of (?:order|calibration|range)|broke|broken|cracked|damaged|"
        r"leak(?:s|ed|ing)?|dead|died|dropped|overboard|lost|forgot(?:ten)?|missing|"
        r"fail(?:s|ed|ing|ure)?|faulty?|malfunction(?:s|ed|ing)?|trouble|problems?|issues?|bad|"
        r"wrong|errors?|suspect|drift(?:s|ed|ing)?|foul(?:ed|ing)|stuck|erratic|unstable"
    ),
    # Sensors, generic equipment, and references to the remaining or all equipment
    "T": r"temp|temperature|thermometer|thermistor",
    "O": r"(?:dissolved )?oxygen|o2|winkler",
    "H": r"ph",
    "S": r"salinity|salinometer|refractometer|hydrometer|conductivity",
    "E": _EQUIPMENT_PATTERN,
    "R": r"everything else|all (?:the )?(?:others?|else|rest)|rest|others?|otherwise",
    "W": r"boat|sampler|sonde|everything|all|whole",
    # Negations, and verbs for normal operation, which only count when negated
    "N": r"no|not|non|none|never|neither|cannot|stopped|quit|[a-z]{2,6}n['’]t",
    "V": r"settled?|work(?:s|ed)?|calibrated?|start|respond(?:ing)?|stabili[sz]e|read",
    # Conjunctions, clause separators and stop words
    "A": r"and",
    ";": r"but",
    " ": r"the|a|an|our|both|is|are|was|were|has|had|look(?:s|ed)?|with",
    # Qualifiers and field conditions, which name no equipment but disqualify a clause as praise
    "Q": (
        r"would|could|did|does|will|again|too|also|n?or|for|of|at|to|today|noon|taken|see|field|"
        r"sheet|calm|wind|windy|rain|sunny|cloudy|tide|rising|falling|replicate"
    ),
}
_SUBJECT_PATTERN = "[TOHSR]"
_SUBJECT_LIST_PATTERN = f"{_SUBJECT_PATTERN}(?:A{_SUBJECT_PATTERN})*+"

# Rewrite rules for a comment's token string, applied in order.
_REWRITE_RULES = (
    # Merge equipment tokens into the preceding sensor token.
    (f"({_SUBJECT_PATTERN})E++", "$1"),
    # A negation's scope spans lists and commas up to the next verdict, turning praise into a fault.
    # Before a fault or another negation it is ambiguous, as it may apply to the preceding words.
    ("N(?=[^NFGV;]*+[NF])", "X"),
    ("N([^NFGV;]*+)[GV]", "$1F"),
    ("N", "F"),
    # After a verdict, "and" starts a new clause. Before one, it only joins the verdict's subjects.
    ("([FG][^FGA,;]*+)A", "$1;"),
)


def parse_comments(df: DataFrame, comment_col: str) -> DataFrame:
    """Parse each comment, adding per-clause `verdicts`, `unknown_words` and derived columns.

    `reports_fault` is true if any clause reports a fault, and `in_doubt` lists the suspect
    measures. A null comment has no clauses and flags no measures.
    """
    tokens = regexp_replace(regexp_replace("_classes", r"[^A-Z,; ]++", "X"), " ", "")
    for pattern, replacement in _REWRITE_RULES:
        tokens = regexp_replace(tokens, pattern, replacement)

    def flag_measure(measure: str, sensor_token: str) -> Column:
        def is_suspect(clause: Column, verdict: Column) -> Column:
            return (verdict == UNCLEAR) | (
                clause.contains(sensor_token) & (verdict != PRAISE)
            )

        suspect_flags = zip_with("_clauses", "verdicts", is_suspect)
        return when(array_contains(suspect_flags, True), measure)

    suspect_measures = array(
        *(flag_measure(*sensor) for sensor in _SENSOR_LETTERS.items())
    )
    unknown_words = regexp_extract_all("_classes", lit(r"[^A-Z,; ]++"), 0)
    return (
        df.withColumn("_classes", _tokenize_comment(coalesce(comment_col, lit(""))))
        .withColumn("_clauses", array_remove(split(tokens, "[,;]"), ""))
        .withColumn("verdicts", transform("_clauses", _classify_clause))
        .withColumn("unknown_words", array_distinct(unknown_words))
        .withColumn(
            "reports_fault", exists("_clauses", lambda clause: clause.contains("F"))
        )
        .withColumn("in_doubt", array_compact(suspect_measures))
        .drop("_classes", "_clauses")
    )


def _tokenize_comment(comment: Column) -> Column:
    """Replace known words with uppercase tokens and leave unknown words in lowercase."""
    # Treat "do" as dissolved oxygen only when it is uppercase or precedes an equipment term.
    oxygen_pattern = rf"\b(?:DO\b|(?i:d\.o\b\.?|do(?= {_EQUIPMENT_PATTERN}\b)))"
    text = lower(regexp_replace(comment, oxygen_pattern, " oxygen "))
    for token, token_pattern in _TOKEN_PATTERNS.items():
        text = regexp_replace(text, rf"\b(?:{token_pattern})\b", token)
    # A question never counts as praise, and a colon after a subject does not end the clause.
    punctuation = {
        r"\?": "Q;",
        r"(?<=[TOHSER]):": " ",
        r"[.!\n]": ";",
        r'[-:()"]': ",",
        r"\s": " ",
    }
    for pattern, replacement in punctuation.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def _classify_clause(clause: Column) -> Column:
    has_sensor = clause.rlike("[TOHS]")
    has_fault = clause.contains("F")
    return (
        when(
            clause.rlike(f"^(?:{_SUBJECT_LIST_PATTERN}G|G{_SUBJECT_LIST_PATTERN})$"),
            PRAISE,
        )
        .when(clause.rlike("[XEWR]") | (has_fault & ~has_sensor), UNCLEAR)
        .when(has_fault, FAULT)
        .when(has_sensor, MENTION)
        .otherwise(REMARK)
    )
