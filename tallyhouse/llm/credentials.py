"""Finding and redacting credentials, whose parts may lie apart, in built-in functions alone.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong rules match what
is a secret or an access key wherever it stands. Weak rules match what is harmless on its own, such
as a user name, a short password or a URL. A weak part is reported only if a complementary part lies
near it in the same scope: a secret needs an identifier or an endpoint, and those need a secret. A
scope ends at a blank line or at a section header such as `[staging]`.

Only the matches are shuffled, never the texts in which nothing is found.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import any_of
from tallyhouse.functions.frames import with_columns_once
from tallyhouse.llm.relations import nested_literal
from tallyhouse.sources.scratch import materialise_to_scratch

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
_BORDER = "border"

# Finding a code point takes a scan from the start of a string, so long texts are cut into pages.
_PAGE_LENGTH = 512


@dataclass(frozen=True)
class Rule:
    """A part is a `value` of at least `min_length` characters, right after its `lead`.

    Matches are leftmost and don't overlap within a rule; those that are too short are dropped
    afterwards. Every match contains one of the `clues`, so texts without any are not searched.
    """

    kind: str
    role: str
    lead: str
    value: str
    min_length: int = 1
    clues: tuple[str, ...] = ("",)
    strong: bool = False

    @property
    def pattern(self) -> str:
        """The whole match, in which group 1 is the value."""
        return f"{self.lead}({self.value})"


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_SECRET_NAME = "password|passwd|secret|token|api_?key"
_TOKEN_CHAR = "[A-Za-z0-9+/_.=-]"
_BASE64 = "[A-Za-z0-9+/]"
_HOST = r"[A-Za-z0-9](?:[A-Za-z0-9.-]{0,251}[A-Za-z0-9])?(?::[0-9]{1,5})?"
_URL_CHAR = r"""[^\s/@"'<>]"""

RULES = (
    Rule(
        "assign",
        SECRET,
        f"(?i:{_SECRET_NAME}){_ASSIGNMENT_PATTERN}",
        f"{_TOKEN_CHAR}+",
        8,
        _ASSIGNMENT_OPERATORS,
        strong=True,
    ),
    Rule("access", IDENTIFIER, "", "AKIA[A-Z0-9]+", 16, ("AKIA",), strong=True),
    Rule("hex", SECRET, "", "[0-9a-f]{32,}", strong=True),
    Rule(
        "user",
        IDENTIFIER,
        f"(?i:user(?:_?name|_?id)?|login|uid|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}(?!AKIA)",
        r"[A-Za-z0-9][\w.@+-]*",
        clues=_ASSIGNMENT_OPERATORS,
    ),
    Rule(
        "password",
        SECRET,
        rf"(?:(?i:{_SECRET_NAME}){_ASSIGNMENT_PATTERN}(?!{_TOKEN_CHAR}{{8,}}+(?![^\s\"',;&]))"
        rf"|(?i:(?<![a-z])(?:pwd|pass|passphrase)|(?:secret|access|account)_?key){_ASSIGNMENT_PATTERN})",
        r"""[^\s"',;&]+""",
        3,
        _ASSIGNMENT_OPERATORS,
    ),
    Rule(
        "key",
        SECRET,
        f"(?<!{_BASE64})(?={_BASE64}{{40}}(?!{_BASE64}))"
        f"(?={_BASE64}*[A-Z])(?={_BASE64}*[a-z])(?={_BASE64}*[0-9+])",
        f"{_BASE64}{{40}}",
    ),
    Rule(
        "host",
        ENDPOINT,
        f"(?i:host(?:_?name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?![A-Za-z0-9+]{{1,30}}://)",
        _HOST,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    Rule(
        "url_user",
        IDENTIFIER,
        "://",
        rf"[\w.%+-]++(?=(?::{_URL_CHAR}*+)?@)",
        clues=("://",),
    ),
    Rule(
        "url_password", SECRET, r"://[\w.%+-]*+:", f"{_URL_CHAR}++(?=@)", clues=("://",)
    ),
    Rule("url_host", ENDPOINT, f"://(?:{_URL_CHAR}*+@)?", _HOST, clues=("://",)),
)

_SCOPE_BOUNDARY = Rule(
    _BORDER, _BORDER, "", r"\n(?=[ \t\r]*\n|[ \t]*\[[^\]\n]{1,80}\][ \t\r]*\n)"
)


def find_credentials(documents: DataFrame, reach: int = 200) -> DataFrame:
    """One row for each row of `documents`: its `doc_id` and the `spans` found in its whole `text`.

    A span has its `start` and `end` in code points (from 0, the end excluded), the `kind` and
    `role` of its rule, whether that is `strong`, and as `partner` the start of the nearest
    complementary part at most `reach` characters away, if any. It covers the value; the match, with
    the name that the value is assigned to, begins at `match_start`. Spans are ordered by start,
    then as in `RULES`, and may overlap.

    A null or empty text has no spans. Each row is judged by its own text, also if its id is null or
    repeated. Other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("string"))
    suspects = materialise_to_scratch(
        texts.select("doc_id", _prefilter_text(F.col("text")).alias("text")), "suspects"
    )
    rows = _with_row_position(suspects.filter(F.col("text").isNotNull()))
    span = F.struct(
        "start", "rule", "end", "kind", "role", "strong", "partner", "match_start"
    )
    spans = (
        _get_reportable_parts(rows, reach)
        .groupBy("place")
        .agg(F.collect_list(span).alias("spans"))
    )
    listed = F.transform(F.array_sort("spans"), lambda found: found.dropFields("rule"))
    found = rows.join(spans, "place", "left").select(
        "doc_id", F.coalesce(listed, F.array()).alias("spans")
    )
    nothing = F.array().cast(found.schema["spans"].dataType)
    return found.union(
        suspects.filter(F.col("text").isNull()).select("doc_id", nothing)
    )


def redact_credentials(
    documents: DataFrame, reach: int = 200, mark: str = "<redacted>"
) -> DataFrame:
    """All rows and columns of `documents`, with each span of `find_credentials` replaced by `mark`.

    Spans that overlap or touch become one mark. Texts without spans, null too, stay as they are.
    The work on a text grows with its length plus its spans, not with their product.
    """
    rows = documents.select(
        "doc_id", F.col("text").cast("string"), F.struct("*").alias("row")
    )
    is_suspect = _prefilter_text(F.col("text")).isNotNull()
    suspects = _with_row_position(
        materialise_to_scratch(rows.filter(is_suspect), "suspects")
    )
    found = suspects.drop("text").join(
        _compute_gaps(_get_reportable_parts(suspects, reach)), "place", "left"
    )
    text = F.col("row.text").cast("string")
    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_LENGTH}}}"), 0)
    found = with_columns_once(found, {"pages": pages})
    kept = F.array_append(
        F.transform("gaps", _extract_gap_text), F.substr(text, F.col("rest") + 1)
    )
    redacted = F.col("row").withField(
        "text", F.coalesce(F.array_join(kept, mark), text)
    )
    both = rows.filter(~is_suspect).select("row").union(found.select(redacted))
    return both.select("row.*")


def _may_match(text: Column, rule: Rule) -> Column:
    return any_of(text.contains(clue) for clue in rule.clues) & text.rlike(rule.pattern)


def _prefilter_text(text: Column) -> Column:
    """The text if it has a strong part or a secret, without which nothing in it is reported."""
    needed = (rule for rule in RULES if rule.strong or rule.role == SECRET)
    return F.when(any_of(_may_match(text, rule) for rule in needed), text)


def _with_row_position(suspects: DataFrame) -> DataFrame:
    """Tell stored rows apart by their `place` in the files, whatever their ids."""
    return suspects.withColumn(
        "place", F.struct("_metadata.file_name", "_metadata.row_index")
    )


def _get_reportable_parts(rows: DataFrame, reach: int) -> DataFrame:
    """The parts that are strong or have a `partner`."""
    parts = materialise_to_scratch(_extract_candidate_parts(rows), "parts")
    linked = parts.join(
        _find_nearest_partners(parts, reach), ["place", "rule", "start"], "left"
    )
    return linked.filter(F.col("strong") | F.col("partner").isNotNull())


def _matches(text: Column, rule: Rule) -> Column:
    """For each match, how far it ends after the one before it, its length and that of its value."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, 1).alias("value"),
    )
    measured = F.transform(
        F.filter(pieces, lambda piece: piece["whole"].isNotNull()),
        lambda piece: F.struct(
            (F.length(piece["gap"]) + F.length(piece["whole"])).alias("advance"),
            F.length(piece["whole"]).alias("matched"),
            F.length(piece["value"]).alias("length"),
        ),
    )
    return F.when(_may_match(text, rule), measured)


def _extract_candidate_parts(rows: DataFrame) -> DataFrame:
    """Every candidate part, with its span and the number of its scope."""
    rules = (*RULES, _SCOPE_BOUNDARY)
    facts = nested_literal(
        list(map(asdict, rules)),
        "ARRAY<STRUCT<kind STRING, role STRING, strong BOOLEAN, min_length INT>>",
    )
    by_rule = F.array(*(_matches(F.col("text"), rule) for rule in rules))
    matches = (
        rows.select("place", F.posexplode(by_rule).alias("rule", "matches"))
        .select("place", "rule", F.posexplode("matches").alias("number", "match"))
        .select("place", "rule", "number", "match.*")
        .repartition("place")
    )
    so_far = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum("advance").over(so_far.partitionBy("place", "rule").orderBy("number"))
    borders = F.count_if(F.col("role") == _BORDER)
    return (
        matches.withColumns({"end": end, "facts": F.get(facts, "rule")})
        .filter(F.col("length") >= F.col("facts.min_length"))
        .withColumns(
            {
                "start": F.expr("`end` - length"),
                "match_start": F.expr("`end` - matched"),
            }
        )
        .select("place", "rule", "match_start", "start", "end", "facts.*")
        .withColumn(
            "scope", borders.over(so_far.partitionBy("place").orderBy("start", "rule"))
        )
        .filter(F.col("role") != _BORDER)
    )


def _find_nearest_partners(parts: DataFrame, reach: int) -> DataFrame:
    """The nearest complementary part of each part that has one.

    This is an interval join: both sides are laid on a grid of cells as wide as the reach, so a part
    meets only the bounded number of parts around it, however many its document has.
    """

    def cells(margin: int) -> Column:
        first = F.col("start") - margin
        last = F.col("end") + margin
        return F.explode(
            F.sequence(*(F.floor(x / max(reach, 1)) for x in (first, last)))
        )

    is_secret = F.col("role") == SECRET
    seekers = parts.withColumns({"cell": cells(reach), "wants_secret": ~is_secret})
    offers = parts.select(
        "place",
        "scope",
        cells(0).alias("cell"),
        is_secret.alias("wants_secret"),
        F.col("start").alias("partner"),
        F.col("end").alias("partner_end"),
    )
    gap = F.greatest(
        F.col("partner") - F.col("end"), F.col("start") - F.col("partner_end")
    )
    return (
        seekers.join(offers, ["place", "scope", "cell", "wants_secret"])
        .filter(gap.between(0, reach))
        .groupBy("place", "rule", "start")
        .agg(F.min_by("partner", F.struct(gap, "partner")).alias("partner"))
    )


def _compute_gaps(parts: DataFrame) -> DataFrame:
    """Each row's `gaps`, one before each stretch that parts cover, and where its `rest` begins."""
    in_order = Window.partitionBy("place").orderBy("start", "rule")
    covered = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.struct(F.zeroifnull("covered").alias("start"), F.col("start").alias("end"))
    opens = F.col("covered").isNull() | (F.col("start") > F.col("covered"))
    gaps = F.array_sort(F.collect_list(F.when(opens, gap))).alias("gaps")
    rest = F.max("end").cast("int").alias("rest")
    return parts.withColumn("covered", covered).groupBy("place").agg(gaps, rest)


def _extract_gap_text(gap: Column) -> Column:
    """The text of a gap, taken from only those of the row's `pages` that it touches."""
    start = gap["start"].cast("int")
    end = gap["end"].cast("int")
    numbers = F.sequence(*((x / _PAGE_LENGTH).cast("int") for x in (start, end)))
    touched = F.array_join(
        F.transform(numbers, lambda number: F.get("pages", number)), ""
    )
    return F.substr(touched, start % _PAGE_LENGTH + 1, end - start)
