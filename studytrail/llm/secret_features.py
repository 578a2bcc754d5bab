"""Secret candidate regex and classifier features, defined as Spark SQL expressions.

The pattern deliberately favours recall: it also matches digests, numbers, placeholders and long
words. A classifier uses the features below to separate these false positives from credentials.
"""

from __future__ import annotations

_VALUE_DELIMITERS = r"\s\x22\x27`,;"
_PEM_HEADER = (
    r"(?:\s|\\[rn])*+(?:Proc-Type|DEK-Info|Version|Comment|Charset): [^\r\n\\]*+"
)
_PEM_END = r"-----END [A-Z ]{3,40}-----"
_URL_PASSWORD = r"[^\s:@/]{6,}+(?=@)"
_URL_WITH_PASSWORD = rf"[\w+.:-]{{1,40}}://[^\s:@/]*+:{_URL_PASSWORD}"
_CANDIDATE_ALTERNATIVES = (
    # A PEM private key through its END line, regardless of headers or line prefixes.
    r"-----BEGIN (?=[A-Z ]{0,33}PRIVATE)[A-Z ]{3,40}-----"
    rf"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+{_PEM_END}",
    # Any other PEM block, or a truncated one.
    rf"-----BEGIN [A-Z ]{{3,40}}-----(?:{_PEM_HEADER})*+[A-Za-z0-9+/=\s\\]++(?:{_PEM_END})?",
    # The password in a URL such as scheme://user:password@host, where the user may be empty.
    rf"(?<=\w:|://:){_URL_PASSWORD}",
    # The value of an assignment, unless it is a URL with a password (handled above).
    rf"(?<=[:=] ?[\x22\x27]?)(?![/=]|{_URL_WITH_PASSWORD})[^{_VALUE_DELIMITERS}&]{{8,}}+",
    # A long token in any context, with optional dot-separated segments.
    r"[A-Za-z0-9][\w+/-]{19,}+(?:\.[\w-]{10,}+){0,2}={0,2}",
)
CANDIDATE_PATTERN = rf"(?<!\w)(?:{'|'.join(_CANDIDATE_ALTERNATIVES)})"

# Length of the shortest possible match of CANDIDATE_PATTERN.
MIN_CANDIDATE_LENGTH = 6

CONTEXT_CHARACTERS = 48

# Words that are common in identifiers, placeholders and prose, but rare in random strings.
DICTIONARY = """
    about access account action admin application auth base bucket buffer build cache change class
    client cloud code config connection content context control create current data default delete
    demo development document dummy element enable enter environ error event example export factory
    fake field file format from function get goes handler header here host http image import index
    information input insert internal key length list local login manager message method model
    module name network none null number object option output pass path placeholder private process
    production project property provider public query random read redacted remove replace request
    required resource response result sample secret server service session setting source state
    storage string student system table template test text the this time token type undefined update
    user value variable version window with word write xxxx your
""".split()

# Keywords that typically precede a credential, and those that precede a harmless random string.
_SECRET_WORDS = "passw|pwd|passphrase|secret|token|key|credential|auth|bearer"
_HARMLESS_WORDS = (
    "commit|sha[-0-9]|md5|hash|digest|checksum|integrity|etag|uuid|revision|version|"
    "(?:request|trace|order|build)[_ -]?id|card|public"
)

# Key prefixes of well-known issuers.
_ISSUER_PREFIXES = (
    r"A[KS]IA[A-Z0-9]{16}$|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|hf_|npm_|"
    r"SG\.|eyJ[\w-]+\.eyJ|-----BEGIN [A-Z ]*PRIVATE"
)

_CHAR_CLASSES = ("a-z", "A-Z", "0-9")
_CLASS_TRANSITION_PATTERN = "|".join(
    f"[{chars}](?=[^{chars}])" for chars in _CHAR_CLASSES
)


def _match_ratio_sql(pattern: str) -> str:
    """Return SQL for the fraction of the candidate's characters matched by ``pattern``."""
    unmatched_sql = f"regexp_replace(candidate.value, r'{pattern}', '')"
    return f"1 - length({unmatched_sql}) / length(candidate.value)"


def _field_matches_sql(field: str, pattern: str) -> str:
    return f"coalesce(candidate.{field} RLIKE r'{pattern}', false)"


def _preceded_by_sql(keywords: str, max_distance: int) -> str:
    return _field_matches_sql(
        "before", rf"(?i)(?:{keywords})\w*\W*(?:\w+\W+){{0,{max_distance - 1}}}$"
    )


# Each feature is a SQL expression over the ``candidate`` struct, which holds the matched ``value``,
# the context ``before`` and ``after`` it, and the document ``path``.
FEATURES = {
    "length": "length(candidate.value)",
    "class_transitions": _match_ratio_sql(_CLASS_TRANSITION_PATTERN),
    "letter_digit_transitions": _match_ratio_sql("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
    "repeat_transitions": _match_ratio_sql(r"(.)(?=\1)"),
    "digits": _match_ratio_sql("[0-9]"),
    "capitals": _match_ratio_sql("[A-Z]"),
    "separators": _match_ratio_sql("[-_./:]"),
    "dictionary_coverage": _match_ratio_sql(
        "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
    ),
    "issuer_prefix": _field_matches_sql("value", f"^(?:{_ISSUER_PREFIXES})"),
    "template_syntax": _field_matches_sql(
        "value", r"^(?:\$\{|\$[A-Z_]+$|\{\{|<|%\()|\w[(\[]"
    ),
    "assigned": _field_matches_sql("before", r"[:=]\W*$"),
    "user_before": _field_matches_sql("before", r"://[^\s:/]*:$"),
    "secret_name": _preceded_by_sql(_SECRET_WORDS, 1),
    "secret_word_near": _preceded_by_sql(_SECRET_WORDS, 2),
    "harmless_name": _preceded_by_sql(_HARMLESS_WORDS, 1),
    "disclaimer_after": _field_matches_sql(
        "after", r"(?i)^\W*(?:example|dummy|fake|placeholder)"
    ),
    "sample_path": _field_matches_sql(
        "path", r"(?i)(^|[/_.])(tests?|examples?|samples?|docs?|md)($|[/_.])"
    ),
    "settings_path": _field_matches_sql(
        "path", r"(?i)\.(?:env|ini|ya?ml|properties|pem)$|config|settings"
    ),
    "lock_path": _field_matches_sql("path", r"(?i)lock|\.sum$"),
}

FEATURE_ARRAY = f"array({', '.join(f'double({expr})' for expr in FEATURES.values())})"
