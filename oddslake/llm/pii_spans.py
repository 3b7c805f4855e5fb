"""Spark SQL expressions that find candidate PII in text and extract classifier features for each match.

A *span* is a struct of `kind`, `start` and exclusive `end` in code points, and `start_byte` and `end_byte`.
Every pattern runs in linear time and constant stack space, even on very long runs of letters or digits.
"""

from __future__ import annotations

from dataclasses import dataclass

from oddslake.llm.corpus import let

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
SPAN_FIELDS = ("kind", "start", "end", "start_byte", "end_byte")


@dataclass(frozen=True)
class PiiPattern:
    """A regex for one kind of PII. `hint` is a cheap prefilter on `body` that must pass for any text with a match.

    `check` is a SQL predicate on the matched text (`found`) and its `digits` that validates the match as a span.
    """

    kind: str
    pattern: str
    hint: str
    check: str = "true"


_LUHN_CHECK = """aggregate(
    transform(split(reverse(right(digits, 20)), ''), (digit, i) -> (ascii(digit) - 48) * (1 + i % 2)),
    0, (total, value) -> total + value - IF(value > 9, 9, 0)) % 10 = 0"""
_IPV4_OCTETS_CHECK = (
    r"found RLIKE r'^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$'"
)
_YEAR_PATTERN = r"(19|20)\d\d"
_IBAN_MOD97_CHECK = """found RLIKE '^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,40}$' AND aggregate(
    transform(split(replace(substr(found, 5), ' ') || left(found, 4), ''), sign -> int(conv(sign, 36, 10))),
    0, (rest, value) -> (rest * IF(value > 9, 100, 10) + value) % 97) = 1"""

# Formats that count as PII regardless of context.
HIGH_CONFIDENCE_PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(body, '@')",
    ),
    PiiPattern(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "numeric",
        _IPV4_OCTETS_CHECK,
    ),
    PiiPattern(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "numeric",
        f"length(digits) BETWEEN 16 AND 19 AND {_LUHN_CHECK}",
    ),
    PiiPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "contains(body, '+')",
        "length(digits) BETWEEN 8 AND 15",
    ),
)

# Looser formats that also match non-PII text. Matches may overlap, and each is scored by the classifier.
_AT_PATTERN = r"(?: ?[\[({<]at[\])}>] ?| @ )"
_DOT_PATTERN = r"(?: ?[\[({<]dot[\])}>] ?| dot |\.)"
CANDIDATE_PATTERNS = (
    PiiPattern(
        "email",
        rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+(?:{_AT_PATTERN}[\w-]{{1,63}}+{_DOT_PATTERN}| at [\w-]{{1,63}}+ dot )"
        rf"(?:[\w-]{{1,63}}+{_DOT_PATTERN}){{0,4}}[a-z]{{2,24}}+",
        r"contains(body, ' @ ') OR body RLIKE r'[tT](?i:(?<=at)[\])}>]|(?<= dot) )'",
    ),
    PiiPattern(
        "ip",
        r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![\w:])|(?<![\w.])\d{1,3}(?:\[\.\]\d{1,3}){3}(?!\w)",
        "contains(body, ':') OR contains(body, '[.]')",
    ),
    PiiPattern(
        "card",
        r"\d(?<!\w\d)(?:\d{12,18}|\d{3}([ .-])\d{4}\1\d{4}\1\d{4}|\d{3}([ .-])\d{6}\2\d{4,5})(?!\w)",
        "numeric",
    ),
    PiiPattern(
        "phone",
        r"[(\d](?<![\w+.-].)\d{1,5}\)?(?:[ ./-]?\d{2,4}){2,4}(?![\w@]|[.-]\d)",
        "numeric",
    ),
    PiiPattern("ssn", r"\d(?<![\w.-]\d)\d\d([ -]?)\d\d\1\d{4}(?!\w|[.-]\d)", "numeric"),
    PiiPattern(
        "iban",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
        "numeric",
    ),
    # Secrets: a long base64-like token containing a digit, or the value in a `name=value` or `name: value` pair.
    PiiPattern(
        "secret",
        r"(?<![\w+/-])(?=[\w+/-]{20})[A-Za-z_+/-]*+\d[\w+/-]*+={0,2}",
        "numeric AND body RLIKE '[0-9](?:[A-Za-z]|(?<=[A-Za-z].))'",
    ),
    PiiPattern(
        "secret",
        r"(?<=[=:]|[=:][ \x22\x27]|[=:] [\x22\x27])[\w!#$%&*+@^~-][\w!#$%&*+/@^~-]{7,}+",
        "contains(body, '=') OR contains(body, ':')",
    ),
)

# Context keywords in English, French, German and Spanish that indicate each kind of PII, or a non-PII number.
PII_CUES = {
    "email": ("email", "e-mail", "mail", "write", "contact", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "client", "host", "login", "adresse"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "carte",
        "karte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "téléphone",
        "telefon",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "transfer", "compte", "konto", "cuenta"),
    "secret": (
        "token",
        "key",
        "apikey",
        "secret",
        "password",
        "passwd",
        "bearer",
        "passe",
        "passwort",
        "contraseña",
    ),
}
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "isbn",
        "serial",
        "tracking",
        "version",
        "build",
        "part",
        "total",
        "date",
        "time",
        "ref",
    ),
    *(
        "commande",
        "facture",
        "bestellung",
        "rechnung",
        "pedido",
        "factura",
        "commit",
        "checksum",
        "hash",
        "digest",
    ),
)


def _preceded_by_cue(cues: tuple[str, ...], between: str = r"\D*") -> str:
    """Return SQL that tests whether a cue word precedes the match, by default with no digits in between."""
    return (
        rf"before RLIKE r'(?iU)(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}}){between}$'"
    )


# Shannon entropy in tenths of a bit per character. Each distinct character costs one pass over the match, and the
# patterns allow fewer than 100 distinct characters.
_ENTROPY_SQL = """-10 * aggregate(
    transform(array_distinct(split(found, '')), sign -> 1 - length(replace(found, sign)) / length(found)),
    0D, (total, share) -> total + share * log2(share))"""

# Classifier features, computed from the matched text (`found`), its `digits`, and the context `before` and `after` it.
FEATURES = {
    **{f"is_{kind}": f"kind = '{kind}'" for kind in PII_KINDS},
    "length": "length(found)",
    "digits": "length(digits)",
    "distinct_digits": "size(array_distinct(split(digits, '')))",
    "entropy": _ENTROPY_SQL,
    "digit_runs": "regexp_count(found, '[0-9]+')",
    "mixed_case": "found != lower(found) AND found != upper(found)",
    "in_quotes": r"before RLIKE r'[\x22\x27]$'",
    "groups": r"regexp_count(found, r'\w+')",
    "first_group": r"length(regexp_extract(found, r'\w+', 0))",
    "last_group": r"length(regexp_extract(found, r'\w+$', 0))",
    "dashes": "contains(found, '-')",
    "dots": "contains(found, '.')",
    "brackets": r"found RLIKE r'[\[({<]'",
    "leading_zero": "startswith(digits, '0')",
    "passes_check": f"""CASE kind WHEN 'card' THEN digits RLIKE '^[2-6]' AND {_LUHN_CHECK} WHEN 'iban' THEN {_IBAN_MOD97_CHECK}
        WHEN 'ssn' THEN digits RLIKE '^(?!000|666|9)...(?!00)..(?!0000)'
        WHEN 'ip' THEN regexp_count(found, '::') = 1 AND digits != '' OR regexp_count(found, ':') = 7
        WHEN 'email' THEN found RLIKE r'(?i)\\W(com|org|net|edu|gov|[a-z]{{2}})$' ELSE false END""",
    "like_a_date": rf"found RLIKE r'^({_YEAR_PATTERN}([ ./-]?[01]\d[ ./-]?[0-3]\d|\W{_YEAR_PATTERN})|\d\d?\W\d\d?\W{_YEAR_PATTERN})'",
    "own_cue": f"CASE kind {' '.join(f'WHEN {kind!r} THEN {_preceded_by_cue(cues)}' for kind, cues in PII_CUES.items())} END",
    "harmless_cue": _preceded_by_cue(
        NON_PII_CUES, between=r"\W*(?:(?:is|no|nr|number|id)\W*)?"
    ),
    "after_sign": r"before RLIKE r'[$€£#=/] ?$'",
    "before_unit": r"after RLIKE r'(?i)^ ?(€|(usd|eur|km|kg|ms|bytes)\b)'",
}
_CONTEXT_CHARS = 32


def prefix_scan_sql(array_sql: str, op_template: str) -> str:
    """Return SQL for an O(n log n) inclusive prefix scan of an array. `op_template` is a two-operand format string."""
    strides_sql = "transform(sequence(0, int(log2(greatest(size(terms), 1)))), power -> shiftleft(1, power))"
    step_sql = f"transform(totals, (x, i) -> IF(i < step, x, {op_template.format('totals[i - step]', 'x')}))"
    return let(
        f"aggregate({strides_sql}, terms, (totals, step) -> {step_sql})",
        terms=array_sql,
    )


def matches(rules: tuple[PiiPattern, ...]) -> str:
    """Return SQL for the leftmost, non-overlapping matches of each rule in `body`, with their surrounding context.

    Spark does not return match offsets, so they are computed as a prefix sum of the match and gap lengths.
    """
    scans_sql = ", ".join(
        f"IF({rule.hint}, ('{rule.kind}' AS kind, regexp_extract_all(body, r'{rule.pattern}', 0) AS hits, "
        f"{index} AS finder), NULL)"
        for index, rule in enumerate(rules)
    )
    gap_cases = " ".join(
        f"WHEN {index} THEN split(body, r'{rule.pattern}')"
        for index, rule in enumerate(rules)
    )
    matches_sql = let(
        f"""transform(scan.hits, (hit, i) -> named_struct(
            'span', named_struct(
                'kind', scan.kind,
                'start', int(shiftright(ends[i], 32)) - length(hit), 'end', int(shiftright(ends[i], 32)),
                'start_byte', int(ends[i] & {2**32 - 1}) - octet_length(hit), 'end_byte', int(ends[i] & {2**32 - 1})),
            'found', hit, 'before', right(gaps[i], {_CONTEXT_CHARS}), 'after', left(gaps[i + 1], {_CONTEXT_CHARS})))""",
        gaps=f"CASE scan.finder {gap_cases} END",
        ends=prefix_scan_sql(
            "transform(scan.hits, (hit, i) -> shiftleft(bigint(length(gaps[i]) + length(hit)), 32)"
            " + octet_length(gaps[i]) + octet_length(hit))",
            "{} + {}",
        ),
    )
    return f"flatten(transform(filter(array({scans_sql}), scan -> size(scan.hits) > 0), scan -> {matches_sql}))"


def bind_match_vars(result_sql: str) -> str:
    """Return SQL that evaluates `result_sql` with the variables used by checks and features bound from `match`."""
    bindings = {name: f"match.{name}" for name in ("found", "before", "after")}
    return let(
        result_sql,
        kind="match.span.kind",
        **bindings,
        digits="regexp_replace(found, '[^0-9]', '')",
    )


def bind_text_vars(text_sql: str, result_sql: str, **bindings: str) -> str:
    """Return SQL that evaluates `result_sql` with `body` bound to `text_sql` and each of `bindings` computed once."""
    return let(
        result_sql,
        body=f"coalesce({text_sql}, '')",
        numeric="body RLIKE '[0-9]'",
        **bindings,
    )


def high_confidence_spans_sql() -> str:
    """Return SQL for the spans in `body` that are accepted without the classifier."""
    check_cases = " ".join(
        f"WHEN '{rule.kind}' THEN {rule.check}" for rule in HIGH_CONFIDENCE_PATTERNS
    )
    return f"filter({matches(HIGH_CONFIDENCE_PATTERNS)}, match -> {bind_match_vars(f'CASE kind {check_cases} END')}).span"


def candidate_spans_sql() -> str:
    """Return SQL for each candidate `span` in `body` with its `features` array."""
    features_sql = bind_match_vars(
        f"array({', '.join(f'int({feature})' for feature in FEATURES.values())})"
    )
    return f"transform({matches(CANDIDATE_PATTERNS)}, match -> (match.span AS span, {features_sql} AS features))"
