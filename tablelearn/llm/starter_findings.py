"""Synthetic labelled findings for teams that have no labelled data of their own yet.

Values are randomly generated from public credential formats and common false positives, then
surrounded by words from the corpus. None of them is a real credential.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelearn.llm.secret_candidates import KEY_PREFIXES, find_candidates
from tablelearn.runtime.frames import create_local_df

FINDING_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)

# Variable names for credentials, and for non-secret values that look random.
_KEY_NAMES = (
    "access_key access_token api_key apikey apiKey auth_token Bearer client_secret credentials key "
    "private_key secret secret_key token"
).split()
_PASSWORD_NAMES = "db_password pass passphrase passwd password pwd secret".split()
_HARMLESS_NAMES = (
    "build checksum class commit digest etag file hash href id integrity md5 name order request_id "
    "revision sha1 sha256 src title trace type url user uuid version"
).split()
# Formats for assigning a value to a name.
_ASSIGNMENT_TEMPLATES = [
    '{} = "{}"',
    "{} = '{}'",
    "{}={}",
    '"{}": "{}"',
    "{}: {}",
    "{} {}",
    "{} is {}",
]
_PRODUCTION_PATHS = (
    ".env app/settings.py config/production.yaml deploy/secrets.json ci/run.sh".split()
)
_SAMPLE_PATHS = "docs/tutorial.md examples/demo.py README.md tests/fixtures.py".split()
_PLACEHOLDERS = (
    "******** <your-token-here> [REDACTED] ${API_TOKEN} {{secret_key}} changeme dummy_secret "
    "example-token insert_key_here os.environ.get placeholder REPLACE_ME undefined "
    "YOUR_API_KEY_HERE your_password"
).split()
# Words used in identifiers and placeholders, which a prose corpus's dictionary may lack.
CODE_WORDS = (
    "account api change client config create data default dummy environ example file get handler "
    "here index insert item key list manager name password placeholder redacted replace request "
    "secret server service set string test token undefined update user value your"
).split()
_BASE62 = string.ascii_letters + string.digits


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate up to ``examples`` labelled findings, using ``dictionary`` for the context words."""
    generator = _FindingGenerator(random.Random(seed), [*dictionary, *CODE_WORDS])
    rows = []
    for _ in range(examples):
        path, line, is_secret = generator.example()
        text = f"{generator.prose()} {line} {generator.prose()}"
        rows += [(*finding, is_secret) for _, finding in find_candidates(text, path)][
            :1
        ]
    return create_local_df(spark, rows, FINDING_SCHEMA)


class _FindingGenerator:
    def __init__(self, rng: random.Random, words: Sequence[str]) -> None:
        self.draws = rng
        self.pick = rng.choice
        self.words = words

    def example(self) -> tuple[str, str, bool]:
        """Return a path, a line containing a candidate, and whether the candidate is a secret."""
        all_names = _KEY_NAMES + _PASSWORD_NAMES + _HARMLESS_NAMES
        path = self.pick(
            [self.pick(_PRODUCTION_PATHS), self.pick(_SAMPLE_PATHS), self.word(), ""]
        )
        is_production = path not in _SAMPLE_PATHS
        random_value = self.pick([self.digest, self.opaque])
        weighted_cases = [
            (5, True, lambda: self.named(_KEY_NAMES, random_value())),
            (1, True, lambda: self.named(all_names, self.service_key())),
            (1, True, self.service_key),
            (1, True, lambda: self.named(_PASSWORD_NAMES, self.strong_password())),
            (
                1,
                is_production,
                lambda: self.named(_PASSWORD_NAMES, self.weak_password()),
            ),
            (0.5, True, lambda: self.url(self.strong_password())),
            (0.3, is_production, lambda: self.url(self.weak_password())),
            (0.2, False, lambda: self.url(self.placeholder())),
            (
                1.5,
                False,
                lambda: self.named(_KEY_NAMES + _PASSWORD_NAMES, self.placeholder()),
            ),
            (3, False, lambda: self.named(_HARMLESS_NAMES, random_value())),
            (2, False, lambda: self.named(_HARMLESS_NAMES, self.ordinary())),
            (2, False, self.ordinary),
            (2, False, self.digest),
        ]
        _, is_secret, generate_line = self.draws.choices(
            weighted_cases, [weight for weight, *_ in weighted_cases]
        )[0]
        return path, generate_line(), is_secret

    def named(self, names: Sequence[str], value: str) -> str:
        name = self.pick(names)
        return self.pick(_ASSIGNMENT_TEMPLATES).format(
            self.pick([name, name, name.upper()]), value
        )

    def url(self, password: str) -> str:
        scheme = self.pick(["amqp", "https", "mongodb", "mysql", "postgres", "redis"])
        return f"{scheme}://{self.word()}:{password}@{self.word()}.{self.word()}/"

    def service_key(self) -> str:
        prefix = self.pick(KEY_PREFIXES)
        if prefix == "-----BEGIN":
            body = "\n".join(
                self.chars(_BASE62 + "+/", 64) for _ in range(self.pick([1, 3, 25]))
            )
            return f"{prefix} PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----"
        if prefix == "eyJ":
            return ".".join(
                prefix + self.chars(_BASE62 + "-_", 33, 40, 90) for _ in range(3)
            )
        if prefix.isupper():
            return prefix + self.chars(string.ascii_uppercase + "234567", 16)
        return prefix + self.chars(_BASE62, 20, 24, 36, 48)

    def digest(self) -> str:
        hex_digest = self.chars("0123456789abcdef", 24, 32, 40, 64)
        random_uuid = str(uuid.UUID(int=self.draws.getrandbits(128), version=4))
        return self.pick(
            [hex_digest, hex_digest, hex_digest, hex_digest.upper(), random_uuid]
        )

    def opaque(self) -> str:
        alphabet = self.pick(
            [_BASE62, _BASE62 + "+/", string.ascii_lowercase + string.digits]
        )
        return self.chars(alphabet, 16, 20, 24, 32, 40, 64)

    def strong_password(self) -> str:
        return self.chars(_BASE62 + "!#$%*+?^", 10, 12, 16, 20)

    def weak_password(self) -> str:
        return (
            self.word().title()
            + self.chars(string.digits, 2, 3, 4)
            + self.pick(["", "!", "#"])
        )

    def placeholder(self) -> str:
        filler = self.pick(["x", "X", "0", string.digits, string.ascii_lowercase]) * 40
        masked = (
            self.pick(["", *KEY_PREFIXES[:-1]]) + filler[: self.pick([16, 24, 32, 40])]
        )
        return self.pick([self.pick(_PLACEHOLDERS), masked, self.identifier()])

    def identifier(self) -> str:
        num_words = self.pick([2, 3, 4])
        words = [
            self.pick([self.word(), self.pick(CODE_WORDS)]) for _ in range(num_words)
        ]
        joined = self.pick("_-/").join(words)
        return self.pick([joined, joined.upper(), "".join(map(str.title, words))])

    def ordinary(self) -> str:
        number = self.chars(string.digits, 8, 16, 16, 19, 24)
        grouped = "-".join(
            self.chars(string.digits, 2, 3, 4, 4) for _ in range(self.pick([4, 5]))
        )
        numbered = (
            f"{self.identifier()}{self.pick('_-/')}{self.chars(string.digits, 1, 2, 4)}"
        )
        return self.pick(
            [number, grouped, numbered, self.identifier(), self.word() + self.word()]
        )

    def prose(self) -> str:
        return " ".join(self.word() for _ in range(self.pick([0, 2, 4, 4])))

    def word(self) -> str:
        """Sample a word, favouring earlier entries to mimic word frequencies in natural text."""
        return self.words[int(len(self.words) ** self.draws.random()) - 1]

    def chars(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.draws.choices(alphabet, k=self.pick(lengths)))
