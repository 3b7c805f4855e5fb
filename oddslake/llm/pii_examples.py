"""Synthetic training examples for the PII classifier, used when no real labels are available.

Each example places one synthetic PII value, or a non-PII look-alike, after words that may or may not be a cue for it.
None of the values is real data. The surrounding text is either synthetic too, or sampled from the corpus to be
redacted.
"""

from __future__ import annotations

import json
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
)

from oddslake.llm.corpus import texts
from oddslake.llm.pii_spans import (
    PII_CUES,
    NON_PII_CUES,
    high_confidence_spans_sql,
    bind_text_vars,
)

# In a template, # is a digit, N a digit from 2 to 9, X a hexadecimal digit, Z a letter or digit, W a word, and ? a
# check digit. These templates are PII unless preceded by a non-PII cue. Emails, IPs and IBANs are PII regardless.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "W [at] W [dot] com",
        "W.W(at)W.org",
        "W at W dot net",
        "W## @ W.de",
        "W {at} W.W.edu",
    ),
    "ip": (
        "2001:db8:XXXX:XXX:XXXX:XX:XXXX:XXXX",
        "2001:db8::XXXX:XXX",
        "fe80::XXX:XXXX:XXXX",
        "1##[.]##[.]#[.]1##",
    ),
    "card": (
        "4### #### #### ###?",
        "5###.####.####.###?",
        "37## ###### ####?",
        "34############?",
        "4###########?",
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "0N## #### ####",
        "(0N#) #######",
    ),
    "ssn": ("1##-N#-N###", "4##-N#-N###", "0N#-N#-N###"),
    "iban": (
        "DE?? #### #### #### #### ##",
        "ES??####################",
        "FR?? #### #### #### #### #### ###",
    ),
    "secret": (
        "sk_live_" + 24 * "Z",
        "ghp_" + 36 * "Z",
        32 * "Z",
        20 * "Z" + "/" + 18 * "Z" + "=",
    ),
}
# These are PII only when preceded by a cue for their own kind.
_AMBIGUOUS_TEMPLATES = {
    "card": (
        "N###############",
        "N### #### #### ####",
        "N###-####-####-####",
        "###############",
    ),
    "phone": ("N#########", "N## ### ###", "N##-####", "0N#########", "N## ### ####"),
    "ssn": ("1##N#N###", "5## N# N###"),
    "secret": (32 * "X", 40 * "X", 64 * "X", 12 * "Z", "W-W##!Z", "ZZZZ#ZZZ"),
}
# These are never PII: dates, times, years, amounts, ISBNs, codes, paths in source code and ordinary prose.
_NON_PII_TEMPLATES = (
    *(
        "20##-0N-1#",
        "1#.0N.19##",
        "0N/1#/20##",
        "20##0N1#",
        "19##-20##",
        "19## 19## 20##",
        "20##-0N-1# 1#",
    ),
    *(
        "1#:3#:0#",
        "XX:XX:XX:XX:XX:XX",
        "add::face::dead",
        "N#.###.###",
        "N# ### ###",
        "N#####.##",
        "######",
        "#######",
    ),
    *(
        "978##########",
        "17###########",
        "0000000000000000",
        "000-00-0000",
        "AB##X###X###X###",
        "## ## ##",
    ),
    *("N##-###-##", "look at the dot product", "W @ W.Wing"),
    *("WWWWing", "required", "W_W_count", "/W/W/20##/W-W-W-W-W", "W_W_W_W_W_version_#"),
)
_FILLERS = ("", "see", "and then", "it was", "voici", "hier ist", "es el", "from the")
_CUE_SEPARATORS = (
    " ",
    ": ",
    " is ",
    " no. ",
    " number ",
    " me on ",
    " = ",
    ' = "',
    "=",
)
_ENDINGS = ("", ".", ", thanks", " and more", "\nNext line", "!!")
_CONTEXT_CHARS = 100
_SYLLABLES = ("an", "be", "co", "di", "el", "fa", "go", "hu", "ki", "lo")


def _fill_template(template: str, rng: random.Random) -> str:
    charsets = {
        "#": "0123456789",
        "N": "23456789",
        "X": "0123456789abcdef",
        "Z": string.ascii_letters + string.digits,
    }
    value = re.sub(
        "W", lambda _: "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))), template
    )
    value = re.sub("[#NXZ]", lambda match: rng.choice(charsets[match[0]]), value)
    if "??" in value:
        iban_digits = "".join(
            str(int(char, 36)) for char in (value[4:] + value[:2]).replace(" ", "")
        )
        return value.replace("??", f"{98 - int(iban_digits + '00') % 97:02}")
    luhn_terms = (
        int(digit) * (2 - i % 2)
        for i, digit in enumerate(re.findall(r"\d", value)[::-1])
    )
    return value.replace(
        "?", str(-sum(sum(divmod(term, 10)) for term in luhn_terms) % 10)
    )


def _generate_sentence(rng: random.Random) -> dict:
    templates = rng.choice(
        (
            _UNAMBIGUOUS_TEMPLATES,
            _AMBIGUOUS_TEMPLATES,
            dict.fromkeys(PII_CUES, _NON_PII_TEMPLATES),
        )
    )
    kind = rng.choice(list(templates))
    value = _fill_template(rng.choice(templates[kind]), rng)
    cues = rng.choice(
        (PII_CUES[kind], PII_CUES[kind], NON_PII_CUES, _FILLERS, _FILLERS)
    )
    prefix = f"{rng.choice(_FILLERS)} {rng.choice(cues)}{rng.choice(_CUE_SEPARATORS)}".capitalize()
    suffix = rng.choice(_ENDINGS)
    if templates is _UNAMBIGUOUS_TEMPLATES:
        is_pii = cues is not NON_PII_CUES or kind in ("email", "ip", "iban")
    else:
        is_pii = templates is _AMBIGUOUS_TEMPLATES and cues is PII_CUES[kind]
    if not is_pii and rng.random() < 0.2:
        prefix, suffix = rng.choice(
            [
                (prefix + "$", suffix),
                (prefix + "#", suffix),
                (prefix, " EUR"),
                (prefix, " km"),
            ]
        )
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if is_pii
        else []
    )
    return {"text": prefix + value + suffix, "spans": spans}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of synthetic `text` labelled with its PII `spans`."""
    rng = random.Random(seed)
    rows_json = lit(json.dumps([_generate_sentence(rng) for _ in range(count)]))
    schema = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
    return spark.range(1, numPartitions=1).select(inline(from_json(rows_json, schema)))


def inject_synthetic_examples(
    docs: DataFrame, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate `count` examples and insert each into a passage from a different document, until passages run out.

    Documents are sampled by hash, and passages are deduplicated. The rest of a passage is weakly labelled:
    high-confidence matches as PII, and everything else as non-PII. Passages that contain a PII cue are excluded,
    because those labels would be wrong too often. This exposes the classifier to the corpus's own context words and
    to the look-alikes that are common in it.
    """
    passage_sql = f"substr(text, 1 + int(pmod(xxhash64(doc_id, {seed}), greatest(length(text), 1))), {2 * _CONTEXT_CHARS})"
    # Presample about twice as many documents as needed, so that the final selection runs on a small input.
    sample_modulus = max(docs.count() // (2 * count + 1), 1)
    sampled = texts(docs).filter(
        f"xxhash64({seed}, doc_id, octet_length(text)) % {sample_modulus} = 0"
    )
    candidates = sampled.selectExpr(f"{passage_sql} AS passage").selectExpr(
        "*", f"xxhash64(passage, {seed}) AS draw"
    )
    cue_pattern = "|".join(word for words in PII_CUES.values() for word in words)
    without_cues = (
        candidates.orderBy("draw")
        .limit(count)
        .filter(~col("passage").rlike(rf"(?iU)(?<!\p{{L}})(?:{cue_pattern})\b"))
    )
    passages = without_cues.distinct().selectExpr(
        "*", "row_number() OVER (ORDER BY draw) AS n"
    )
    examples = generate_synthetic_examples(docs.sparkSession, count, seed).withColumn(
        "n", monotonically_increasing_id() + 1
    )
    with_context = examples.join(passages, "n", "left").selectExpr(
        "spans",
        f"coalesce(left(passage, {_CONTEXT_CHARS}) || ' ', '') AS head",
        f"text || coalesce(' ' || substr(passage, {_CONTEXT_CHARS + 1}), '') AS rest",
    )

    def shift_spans(spans: str, offset: str) -> str:
        return f"transform({spans}, span -> (span.kind AS kind, span.start + {offset} AS start, span.end + {offset} AS end))"

    detected_spans = shift_spans(
        bind_text_vars("head || rest", high_confidence_spans_sql()), "0"
    )
    return with_context.selectExpr(
        "head || rest AS text",
        f"{shift_spans('spans', 'length(head)')} || {detected_spans} AS spans",
    )
