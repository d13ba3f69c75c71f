"""SQL expressions that extract candidate PII spans and compute their classifier features."""

from __future__ import annotations

from typing import NamedTuple

CONTEXT_CHARS = 32


class CandidateGenerator(NamedTuple):
    """A regex whose leftmost, non-overlapping matches are candidates for one kind of PII.

    Matches are validated by `rule`, a SQL predicate on `c.value`, or by the classifier if unset.
    """

    kind: str
    pattern: str
    rule: str | None = None


_DIGITS = "regexp_replace(c.value, '[^0-9]', '')"

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs.
CANDIDATE_GENERATORS = [
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(c.value, '[.]'), part -> try_cast(part AS double) <= 255)",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        f"length({_DIGITS}) >= 13 AND length({_DIGITS}) <= 19 AND luhn_check({_DIGITS})",
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) >= 9 AND length({_DIGITS}) <= 15",
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.%+-])[\w.%+-]{1,64}+"
        r"(?: ?[\[(]at[\])] ?| @ | at (?=[\w-]{1,63}+ dot ))[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{2,63}+){1,4}",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        r"\d(?<!\d\d)(?:\d{12,18}|\d{3}([ .-])\d{4}\1\d{4}\1\d{4}|\d{3}[ -]\d{6}[ -]\d{5})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[\d(+])(?<!\d)(?:0\d(?:[ .-]\d\d){4}"
        r"|(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)|\d{2,5})[ ./-]?\d{3,4}[ .-]?\d{3,4})(?!\d)",
    ),
    CandidateGenerator("national_id", r"\d(?<!\d\d)\d\d([ -]?)\d\d\1\d{4}(?!\d)"),
    CandidateGenerator(
        "iban", r"[A-Z](?<!\w\w)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "birth_date", r"\d(?<!\d\d)(?:\d{3}-\d\d-\d\d|\d?([./])\d\d?\1\d{4})(?!\d)"
    ),
]

# Matches a character that cannot be part of any candidate, so text can be split safely after it:
# either a character no pattern consumes, or a space outside numbers, obfuscated emails and IBANs.
BOUNDARY_PATTERN = (
    r"[^\w .%+@:/()\[\]-]"
    r"| (?<![ ().0-9-] )"
    r"(?<! (?:@|at|dot) |(?:at|dot)\] )(?!(?:@|at|dot) |[\[(](?:at|dot)[\])])"
    r"(?<![A-Z]{2}\d\d[A-Z\d ]{1,36})"
)

PII_KINDS = list(dict.fromkeys(generator.kind for generator in CANDIDATE_GENERATORS))

# Context keywords that indicate each kind of PII, and keywords that indicate non-personal numbers,
# in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "email, mail, contact, write to, courriel, correo",
    "ip": "ip, host, client, login from, address, adresse",
    "card": "card, visa, mastercard, amex, kreditkarte, carte, tarjeta",
    "phone": "phone, tel, call, mobile, fax, telefon, handy, portable, llame",
    "national_id": "ssn, social security, taxpayer, national id",
    "iban": "iban, account, bank, konto, compte, cuenta",
    "birth_date": "born, birthday, date of birth, dob, geboren, naissance, nacimiento",
}
NON_PII_KEYWORDS = (
    "order, invoice, ticket, tracking, serial, part, sku, isbn, version, build, total, population, "
    "timestamp, released, due, rechnung, bestellung, commande, facture, pedido, factura"
)


def sql_let(name: str, value: str, body: str) -> str:
    """Return SQL that binds `value` to `name` in `body`, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def cumulative_sql(values: str, step_template: str = "{} + {}") -> str:
    """Return SQL for a running aggregate (sum by default) of an integer array, with a leading 0."""
    next_value = step_template.format("element_at(so_far, -1)", "item")
    return f"aggregate({values}, array(0), (so_far, item) -> concat(so_far, array({next_value})))"


def candidate_kind_sql(candidate: str) -> str:
    """Return SQL that looks up a candidate's PII kind from its generator index."""
    kinds = ", ".join(f"'{generator.kind}'" for generator in CANDIDATE_GENERATORS)
    return f"array({kinds})[{candidate}.generator]"


def may_have_candidates(text: str) -> str:
    """Return a cheap SQL prefilter that is true for every text containing a candidate."""
    return rf"({text} RLIKE r'[0-9@:(\[]' OR contains({text}, ' dot '))"


def candidates_sql(text: str, prev_chunk: str = "''", next_chunk: str = "''") -> str:
    """Return SQL for all candidates: `generator`, `start`, `end`, `value`, and their context.

    Spark has no function that returns all match offsets, so they are computed as cumulative sums of
    match and gap lengths. If a longer text was split at `BOUNDARY_PATTERN`, the first and last gaps
    extend into `prev_chunk` and `next_chunk`, up to the nearest match in each.
    """

    def scan_sql(pattern: str) -> str:
        fields = f"""named_struct('hits', hits,
            'gaps', IF(size(hits) = 0, hits, split({text}, {pattern})),
            'lead', IF(size(hits) = 0, '', element_at(split({prev_chunk}, {pattern}), -1)),
            'trail', IF(size(hits) = 0, '', split({next_chunk}, {pattern}, 2)[0]))"""
        return sql_let("hits", f"regexp_extract_all({text}, {pattern}, 0)", fields)

    scans = ", ".join(
        scan_sql(f"r'{generator.pattern}'") for generator in CANDIDATE_GENERATORS
    )
    ends = cumulative_sql(
        "transform(scan.hits, (hit, i) -> length(scan.gaps[i]) + length(hit))"
    )
    left_context = "concat(IF(i = 0, scan.lead, ''), scan.gaps[i])"
    right_context = (
        "concat(scan.gaps[i + 1], IF(i + 1 = size(scan.hits), scan.trail, ''))"
    )
    candidates = f"""transform(scan.hits, (hit, i) -> named_struct(
        'generator', generator, 'start', ends[i + 1] - length(hit), 'end', ends[i + 1],
        'value', hit, 'before', lower(substring({left_context}, -{CONTEXT_CHARS})),
        'after', substring({right_context}, 1, {CONTEXT_CHARS})))"""
    return f"flatten(transform(array({scans}), (scan, generator) -> {sql_let('ends', ends, candidates)}))"


def _keyword_distance_sql(keywords: str) -> str:
    """Return SQL for the character distance from a candidate to the nearest preceding keyword."""
    reversed_keywords = "|".join(keyword[::-1] for keyword in keywords.split(", "))
    match_position = rf"regexp_instr(reverse(c.before), r'\b(?:{reversed_keywords})\b')"
    return f"pmod({match_position} - 1, {CONTEXT_CHARS + 1})"


_KEYWORD_DISTANCE_CASES = " ".join(
    f"WHEN '{kind}' THEN {_keyword_distance_sql(keywords)}"
    for kind, keywords in CONTEXT_KEYWORDS.items()
)

# Classifier features, as SQL expressions over the candidate `c`.
FEATURES = {
    "generator": "c.generator",
    "length": "length(c.value)",
    "digits": f"length({_DIGITS})",
    "first_digit": f"ascii({_DIGITS})",
    "separators": "regexp_count(c.value, '[ ./:-]')",
    "has_dialling_marks": "c.value RLIKE '[+(]'",
    "passes_luhn": f"length({_DIGITS}) >= 13 AND luhn_check({_DIGITS})",
    "is_glued": r"c.before RLIKE r'(?:\w|\w[./-])\z' OR c.after RLIKE r'^(?:\w|[.,/-]\d)'",
    "is_amount": r"c.before RLIKE r'[$€£#] ?\z' OR c.after RLIKE r'^ ?(?:[%€]|USD|EUR|km|bytes)'",
    "cue_distance": f"CASE {candidate_kind_sql('c')} {_KEYWORD_DISTANCE_CASES} END",
    "impersonal_cue_distance": _keyword_distance_sql(NON_PII_KEYWORDS),
}
FEATURE_ARRAY = f"array({', '.join(f'double({sql})' for sql in FEATURES.values())})"
