"""Synthetic labelled findings for training an initial secret filter until a team has its own reviewed findings.

Every value is randomly generated to resemble either a credential or a common false positive.
None of them is a real credential.
"""

from __future__ import annotations

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from caseload.frames import create_literal_df
from caseload.llm.secret_scan import CONTEXT_CHARS, DICTIONARY

FINDING_COLUMNS = {
    "value": "string",
    "before": "string",
    "after": "string",
    "path": "string",
    "is_secret": "boolean",
}

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
# Published token formats: prefix, alphabet and length of the random part.
_ISSUER_TOKEN_FORMATS = (
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ASIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", _ALPHANUMERIC + "-_", 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("xoxb-", _ALPHANUMERIC + "-", 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("npm_", _ALPHANUMERIC, 36),
    ("hf_", string.ascii_letters, 34),
    ("eyJ", _ALPHANUMERIC + "-_.", 140),
)
_SECRET_NAMES = (
    "password",
    "DB_PASSWORD",
    "pwd",
    "secret",
    "client_secret",
    "token",
    "API_KEY",
    "apiKey",
    "auth",
)
_PASSWORD_NAMES = ("password", "DB_PASSWORD", "pwd", "passphrase")
_HARMLESS_NAMES = (
    "sha256",
    "md5",
    "commit",
    "checksum",
    "etag",
    "request_id",
    "integrity",
    "revision",
    "public_key",
)
_OTHER_NAMES = (
    "name",
    "title",
    "note",
    "host",
    "contact",
    "handler",
    "date",
    "status",
    "file",
)
_SERVICES = ("aws", "github", "stripe", "azure", "postgres", "smtp", "oauth2", "s3")
_ASSIGNMENT_OPERATORS = ("=", " = ", ": ", '="', ' = "', " = '", '": "')
_QUOTES = ('"', "'")
_SETTINGS_PATHS = (".env", "config/prod.yaml", "deploy/app.ini", "settings.py")
_SAMPLE_PATHS = (
    "README.md",
    "docs/setup.txt",
    "tests/login.py",
    "examples/app.js",
    "package.lock",
)
_OTHER_PATHS = ("", "web", "forum", "src/client.py", "lib/main.go", "news")


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings, half of them secrets, in the schema ``train_secret_filter`` expects."""
    rng, rows = _FindingGenerator(seed), []
    for i in range(count):
        is_secret = i % 2 == 0
        context, value = rng.secret() if is_secret else rng.lookalike()
        example_hint = (
            "for example " if rng.random() < (0.03 if is_secret else 0.15) else ""
        )
        likely_paths = _SETTINGS_PATHS if is_secret else _SAMPLE_PATHS
        path = rng.choice(
            rng.choice(
                [
                    likely_paths,
                    _SETTINGS_PATHS,
                    _SAMPLE_PATHS,
                    _OTHER_PATHS,
                    _OTHER_PATHS,
                ]
            )
        )
        before = f"{rng.word(2)} {example_hint}{context}"[-CONTEXT_CHARS:]
        closing_quote = context[-1] if context.endswith(_QUOTES) else ""
        rows.append(
            (
                value,
                before,
                f"{closing_quote} {rng.word(2)} {rng.word(3)}",
                path,
                is_secret,
            )
        )
    return create_literal_df(spark, FINDING_COLUMNS, rows)


class _FindingGenerator(Random):
    def text(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.choices(alphabet, k=self.choice(lengths)))

    def word(self, syllables: int) -> str:
        consonants = "bcdfghhllmnnnprrrssstttvwz"
        return "".join(
            self.text(consonants, 0, 1, 1, 2, 2, 3, 4) + self.choice("aeeiou")
            for _ in range(syllables)
        )

    def assigned(self, names: tuple[str, ...]) -> str:
        return (
            self.long_name(names) if self.random() < 0.3 else self.choice(names)
        ) + self.choice(_ASSIGNMENT_OPERATORS)

    def quoted(self, names: tuple[str, ...]) -> str:
        return self.choice(names) + self.choice(
            [op for op in _ASSIGNMENT_OPERATORS if op[-1] in _QUOTES]
        )

    def sentence(self) -> str:
        return self.cased(" ".join(self.sample(DICTIONARY, self.randint(2, 5))))

    def long_name(self, names: tuple[str, ...]) -> str:
        words = [
            self.choice(_SERVICES),
            *self.sample(DICTIONARY, self.randint(1, 3)),
            self.choice(names),
        ]
        return self.choice([str.upper, str.upper, str.lower])("_".join(words))

    def cased(self, text: str) -> str:
        return self.choice([text, text, text.capitalize(), text.upper()])

    def identifier(self, n_words: int) -> str:
        words = self.sample(DICTIONARY, n_words)
        return self.choice(
            [
                "".join(map(str.capitalize, words)),
                self.cased(self.choice("_-./").join(words)),
            ]
        )

    def random_string(self) -> str:
        alphabet = self.choice([_HEX, _HEX, _HEX.upper(), _ALPHANUMERIC, _BASE64])
        return self.text(alphabet, *range(12, 33), 32, 32, 40, 40, 40, 48, 64, 64)

    def secret(self) -> tuple[str, str]:
        """Generate a synthetic credential as a (preceding context, value) pair."""
        secret_lhs = self.assigned(_SECRET_NAMES)
        roll = self.random()
        if roll < 0.3:
            prefix, alphabet, length = self.choice(_ISSUER_TOKEN_FORMATS)
            context = self.choice(
                [
                    "",
                    "",
                    secret_lhs,
                    self.assigned(_OTHER_NAMES),
                    self.assigned(("access_key_id",)),
                ]
            )
            return context, prefix + self.text(alphabet, length)
        if roll < 0.6:
            return (
                self.choice(
                    [secret_lhs, secret_lhs, secret_lhs, "Authorization: Bearer "]
                ),
                self.random_string(),
            )
        if roll < 0.75:
            generated = self.text(_ALPHANUMERIC + "!#$%&*", *range(8, 21))
            user_chosen = (
                self.cased(self.word(3))
                + self.text(string.digits, 2, 3, 4)
                + self.text("!#$*", 0, 1)
            )
            return self.choice(
                [secret_lhs, secret_lhs, "postgres://admin:"]
            ), self.choice([generated, user_chosen])
        if roll < 0.85:
            user_chosen = self.cased(self.word(2)) + self.text(
                string.digits, 1, 1, 2, 3
            )
            return secret_lhs, self.choice(
                [user_chosen, user_chosen, self.text(_ALPHANUMERIC + "!#$%&*", 5, 6, 7)]
            )
        if roll < 0.88:
            phrase = " ".join(self.word(2) for _ in range(self.randint(1, 5)))
            return self.quoted(_PASSWORD_NAMES), self.choice(
                [phrase, phrase, self.text(string.digits, 4, 6, 8)]
            )
        if roll < 0.95:
            prefix, alphabet, length = self.choice(_ISSUER_TOKEN_FORMATS)
            token = self.choice(
                [self.random_string(), prefix + self.text(alphabet, length)]
            )
            prefixed_token = (
                f"{self.choice(['Bearer', 'Basic', self.sentence()])} {token}"
            )
            punctuated = self.text(_ALPHANUMERIC + ";;,,  ", *range(8, 21))
            return self.quoted(_SECRET_NAMES), self.choice([prefixed_token, punctuated])
        key_type = self.choice(["", "RSA ", "EC ", "OPENSSH "])
        body = "\n".join(self.text(_BASE64, 64) for _ in range(self.randint(1, 26)))
        return (
            "",
            f"-----BEGIN {key_type}PRIVATE KEY-----\n{body}\n-----END {key_type}PRIVATE KEY-----",
        )

    def lookalike(self) -> tuple[str, str]:
        """Generate a false positive for the candidate regex as a (preceding context, value) pair."""
        secret_lhs = self.assigned(_SECRET_NAMES)
        other_lhs = self.assigned(_OTHER_NAMES)
        roll = self.random()
        if roll < 0.08:
            values = [
                self.cased(self.choice(DICTIONARY)),
                self.text(string.digits, 1, 2),
                self.choice("{[(|-"),
            ]
            return self.choice(
                [(secret_lhs, self.choice(values))] * 3
                + [(self.quoted(_SECRET_NAMES), self.sentence())]
            )
        if roll < 0.13:
            # Prose that happens to have a keyword before a colon.
            return self.choice(
                ["key: ", "secret: ", "token: ", "turkey: "]
            ), self.cased(self.word(self.randint(1, 4)))
        if roll < 0.27:
            template = self.choice(
                ["{}", "{}", "<{}>", "${{{}}}", "{{{{{}}}}}", "os.environ[", "{}()"]
            )
            return secret_lhs, template.format(self.identifier(self.randint(2, 4)))
        if roll < 0.35:
            prefix, _, length = self.choice(
                [("", "", self.randint(8, 40)), self.choice(_ISSUER_TOKEN_FORMATS)]
            )
            return self.choice([secret_lhs, ""]), prefix + self.choice("xX0*-") * length
        if roll < 0.6:
            uuid = "-".join(self.text(_HEX, length) for length in (8, 4, 4, 4, 12))
            context = self.choice(
                [
                    self.assigned(_HARMLESS_NAMES),
                    self.assigned(_HARMLESS_NAMES),
                    other_lhs,
                    "",
                ]
            )
            return context, self.choice(
                [self.random_string(), self.random_string(), uuid]
            )
        if roll < 0.67:
            # A long variable name is itself a candidate, and may follow a setting with an empty value.
            return self.choice(["", "export ", f"{secret_lhs}\n"]), self.long_name(
                _SECRET_NAMES + _HARMLESS_NAMES
            )
        if roll < 0.83:
            return self.choice(["", "", other_lhs]), self.cased(
                self.word(self.randint(4, 14))
            )
        number = self.text(string.digits, *range(8, 25))
        return self.choice(["", other_lhs]), self.choice(
            [self.identifier(self.randint(3, 6))] * 3 + [number]
        )
