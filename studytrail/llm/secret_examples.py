"""Synthetic labelled findings to train on until a team has its own reviewed findings.

Every value is generated from hashes of the row number and formatted to resemble either a credential
or a typical secret-scanner false positive.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from studytrail.functions.columns import union_by_name
from studytrail.functions.sql import text_literal
from studytrail.llm.secret_features import DICTIONARY

_SECRET_NAMES = (
    "password passwd DB_PASSWORD secret client_secret SECRET_KEY token TOKEN access_token "
    "authToken api_key API_KEY apiKey key credentials"
).split()
_HARMLESS_NAMES = (
    "commit sha1 sha256 md5 hash digest checksum integrity etag uuid revision version request_id "
    "trace_id order_id public_key card"
).split()
_NEUTRAL_NAMES = "name title url path class file type note date id value".split()
_ASSIGNMENTS = (' = "', " = '", "=", ": ", '": "', " = ", '="', ' := "')
_PROSE = (
    "",
    "it was given as ",
    "and then the ",
    "see also ",
    "und die ",
    "de la ",
    "so far.\n",
)
_ENDINGS = ("", '"', "'", '",\n', "\n", " and the rest", '" in the end.')
_DISCLAIMERS = ('"  # example only', "  // dummy value", '" (fake)')
_PATHS = (
    "",
    "web",
    "src/main.py",
    "app/client.js",
    ".env",
    "config/app.yml",
    "package-lock.json",
)
_SAMPLE_PATHS = ("tests/test_login.py", "docs/setup.md")
_SYLLABLES = "an ber con de ein er for ge heit in ion lich ment on que re sch st ter th un".split()


def generate_synthetic_findings(
    spark: SparkSession, rows_per_template: int = 400, seed: int = 0
) -> DataFrame:
    """Generate findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    templates = _build_finding_templates(_RandomSqlBuilder(seed))
    row_ids = spark.range(rows_per_template, numPartitions=1)
    return union_by_name(
        row_ids.selectExpr(
            f"{value} AS value",
            f"{before} AS before",
            f"{after} AS after",
            f"{path} AS path",
            f"{is_secret} AS is_secret",
        )
        for is_secret, value, before, after, path in templates
    )


class _RandomSqlBuilder:
    """Builds SQL expressions for seeded pseudorandom values. Each call samples independently."""

    def __init__(self, seed: int) -> None:
        self._salts = (f"{seed}, {i}" for i in itertools.count())

    def number(self, low: int, high: int) -> str:
        return f"int({low} + pmod(xxhash64(id, {next(self._salts)}), {high - low + 1}))"

    def either(self, *expressions: str) -> str:
        return f"elt({self.number(1, len(expressions))}, {', '.join(expressions)})"

    def text(self, options: Sequence[str]) -> str:
        literals = ", ".join(map(text_literal, options))
        return f"element_at(array({literals}), {self.number(1, len(options))})"

    def hex(self, length: int | str) -> str:
        return f"left(sha2(concat_ws('/', id, {next(self._salts)}), 512), {length})"

    def base64(self, length: int | str) -> str:
        return f"left(base64(unhex({self.hex(108)})), {length})"

    def letters(self, min_length: int, max_length: int = 0) -> str:
        """Return SQL for a random alphanumeric string."""
        return f"translate({self.base64(self.number(min_length, max_length or min_length))}, '+/', 'a7')"

    def digits(self, length: int | str) -> str:
        return f"translate({self.hex(length)}, 'abcdef', '024579')"

    def joined(
        self,
        options: Sequence[str],
        separators: Sequence[str],
        min_parts: int,
        max_parts: int,
    ) -> str:
        parts = f"array({', '.join(self.text(options) for _ in range(max_parts))})"
        return f"concat_ws({self.text(separators)}, slice({parts}, 1, {self.number(min_parts, max_parts)}))"

    def any_case(self, expression: str) -> str:
        cased = self.either("text", "upper(text)", "initcap(text)")
        return f"transform(array({expression}), text -> {cased})[0]"

    def key_block(self, *pem_labels: str) -> str:
        body = f"repeat({self.base64(64)} || '\\n', {self.number(1, 25)})"
        pem_template = "'-----BEGIN %1$s-----\\n%2$s-----END %1$s-----'"
        return f"format_string({pem_template}, {self.text(pem_labels)}, {body})"


def _random_string(rng: _RandomSqlBuilder) -> str:
    """Return SQL for an ambiguous string that could be a credential, a checksum or an ID."""
    digest = rng.hex(rng.either("24", "32", "40", "64"))
    uuid = f"concat_ws('-', {', '.join(map(rng.hex, (8, 4, 4, 4, 12)))})"
    return rng.either(digest, digest, uuid, rng.letters(16, 64), rng.base64(44))


def _random_provider_key(rng: _RandomSqlBuilder) -> str:
    """Return SQL for a credential that is identifiable by its format alone."""
    prefix = rng.text(["ghp_", "glpat-", "sk_live_", "sk-", "AIza", "hf_"])
    return rng.either(
        f"{rng.text(['AKIA', 'ASIA'])} || upper({rng.letters(16)})",
        f"{prefix} || {rng.letters(20, 48)}",
        f"concat_ws('-', 'xoxb', {rng.digits(12)}, {rng.digits(12)}, {rng.letters(24)})",
        f"concat('eyJ', {rng.letters(33)}, '.eyJ', {rng.letters(60)}, '.', {rng.letters(43)})",
        rng.key_block("PRIVATE KEY", "RSA PRIVATE KEY", "OPENSSH PRIVATE KEY"),
    )


def _random_placeholder(rng: _RandomSqlBuilder) -> str:
    """Return SQL for a credential placeholder, such as a variable reference or masked value."""
    name = rng.any_case(rng.joined(DICTIONARY, ["", "_", "-", ".", "/"], 2, 5))
    masked_value = f"repeat({rng.text('xX*0')}, {rng.number(8, 40)})"
    templates = [
        "${%s}",
        "<%s>",
        "{{%s}}",
        "os.environ[%s",
        "%s()",
        "%s_123",
        "ghp_%s",
        "sk-%s",
    ]
    return f"format_string({rng.text(['%s'] * 6 + templates)}, {rng.either(name, name, masked_value)})"


def _build_finding_templates(
    rng: _RandomSqlBuilder,
) -> list[tuple[bool, str, str, str, str]]:
    """Return each finding type's ``is_secret`` label and SQL for value, before, after and path."""

    def build_assignment(names: Sequence[str]) -> str:
        return f"{rng.text(_PROSE)} || {rng.text(names)} || {rng.text(_ASSIGNMENTS)}"

    prose = rng.text(_PROSE)
    after = rng.text(_ENDINGS)
    path = rng.text(_PATHS + _SAMPLE_PATHS)
    secret_prefix = build_assignment(_SECRET_NAMES)
    harmless_prefix = build_assignment(_HARMLESS_NAMES)
    neutral_prefix = rng.either(prose, prose, build_assignment(_NEUTRAL_NAMES))
    url_prefix = rng.text(
        ["postgres://app:", "url = mysql://root:", "at https://deploy:"]
    )
    keyword_prefix = rng.text(
        ["Authorization: Bearer ", "the token is ", "my password is ", "api key "]
    )
    private_key_footer = text_literal("-----END PRIVATE KEY-----\n")

    password = f"concat({rng.letters(6, 14)}, {rng.text('!#*-7')}, {rng.digits(2)})"
    public_pem = rng.key_block("PUBLIC KEY", "CERTIFICATE")
    long_word = rng.any_case(rng.joined(_SYLLABLES, [""], 4, 14))
    date = f"concat_ws({rng.text('.-:')}, {', '.join(map(rng.digits, (4, 2, 2)))})"
    number = rng.either(rng.digits(rng.number(8, 32)), date)
    return [
        (True, _random_string(rng), secret_prefix, after, path),
        (True, _random_string(rng), secret_prefix, after, path),
        (True, _random_string(rng), keyword_prefix, after, path),
        (True, password, secret_prefix, after, path),
        (True, password, url_prefix, "'@db.example.com/app'", path),
        (
            True,
            _random_provider_key(rng),
            rng.either(neutral_prefix, secret_prefix, harmless_prefix),
            after,
            path,
        ),
        (True, _random_provider_key(rng), prose, after, path),
        (
            True,
            _random_string(rng),
            secret_prefix,
            rng.text(_DISCLAIMERS),
            rng.text(_PATHS),
        ),
        (False, _random_string(rng), harmless_prefix, after, path),
        (
            False,
            rng.either(_random_string(rng), public_pem),
            neutral_prefix,
            after,
            path,
        ),
        (
            False,
            _random_string(rng),
            secret_prefix,
            rng.text(_DISCLAIMERS),
            rng.text(_SAMPLE_PATHS),
        ),
        (False, _random_placeholder(rng), secret_prefix, after, path),
        (
            False,
            _random_placeholder(rng),
            rng.either(neutral_prefix, secret_prefix, url_prefix),
            after,
            path,
        ),
        (
            False,
            long_word,
            rng.either(neutral_prefix, neutral_prefix, keyword_prefix),
            after,
            path,
        ),
        (False, number, rng.either(neutral_prefix, harmless_prefix), after, path),
        (
            False,
            public_pem,
            rng.either(
                private_key_footer, private_key_footer, neutral_prefix, harmless_prefix
            ),
            after,
            path,
        ),
    ]
