"""Labelled secret-detection seed data for users who have no reviewed findings of their own. All values are synthetic."""

import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskward.llm.frames import literal_table

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits

_SECRET_NAMES = "token api_key apiKey secret password passwd AUTH_TOKEN client_secret access_key DB_PASSWORD".split()
_HARMLESS_NAMES = "sha256 md5 checksum commit revision etag request_id uuid digest integrity hash".split()
_NEUTRAL_NAMES = "name value title class Note type mode".split()
_ASSIGNMENTS = [
    ('{} = "', '"'),
    ("{} = '", "'"),
    ("{}=", ""),
    ("{}: ", ""),
    ('"{}": "', '",'),
    ("{} = ", ""),
]
_PATHS = [
    None,
    "web",
    "crawl/page",
    "src/client.py",
    ".env",
    "config/prod.yaml",
    "docs/guide.md",
    "tests/test_api.py",
]
_PLACEHOLDERS = [
    *"your_api_key_here YOUR-TOKEN-GOES-HERE changeme <insert_secret_here> ${API_TOKEN} {{password}}".split(),
    *"example_password os.environ.get( getPassword() settings.SECRET_KEY required undefined [SECRET]".split(),
]
_PRIVATE_BLOCKS = [
    "PRIVATE KEY",
    "RSA PRIVATE KEY",
    "EC PRIVATE KEY",
    "OPENSSH PRIVATE KEY",
    "PGP PRIVATE KEY BLOCK",
]
_PUBLIC_BLOCKS = ["PUBLIC KEY", "RSA PUBLIC KEY", "CERTIFICATE", "PGP SIGNATURE"]
_SCHEMES = ["https", "postgres", "mongodb", "redis", "amqp"]
_NAME_PARTS = "get set user name file data config service request client default value manager handler test".split()


def generate_seed_findings(
    spark: SparkSession, count: int = 2_400, seed: int = 0
) -> DataFrame:
    """Generate labelled findings, half of which are secrets.

    Each row has a ``candidate``, its context in ``before`` and ``after``, a ``path`` and an ``is_secret`` label.
    """
    generator = _FindingGenerator(seed)
    labels = (index % 2 == 1 for index in range(count))
    rows = [
        (
            *(generator.secret() if is_secret else generator.harmless()),
            generator.choice(_PATHS),
            is_secret,
        )
        for is_secret in labels
    ]
    return literal_table(
        spark,
        rows,
        "candidate string, before string, after string, path string, is_secret boolean",
    )


class _FindingGenerator(random.Random):
    def secret(self) -> tuple[str, str, str]:
        return self.choice(
            [
                self.assigned(self.digest(), _SECRET_NAMES),
                self.assigned(self.key(), _SECRET_NAMES),
                self.assigned(
                    self.chars(_BASE62 + "!@#$%", 8, 18)
                    + self.chars(string.digits, 1, 2),
                    _SECRET_NAMES,
                ),
                self.assigned(self.issued_key(), _SECRET_NAMES + _NEUTRAL_NAMES),
                self.in_prose(self.issued_key()),
                self.in_prose(
                    self.choice([self.key(), self.digest()]),
                    ["Bearer ", "the token is ", "my API key "],
                ),
                self.armoured(_PRIVATE_BLOCKS),
                self.in_url(
                    f"{self.chars(_BASE62, 8, 20)}@{self.word(4, 9)}.example.test/{self.word(3, 8)}"
                ),
            ]
        )

    def harmless(self) -> tuple[str, str, str]:
        masked_value = self.choice("xX0*") * self.randint(8, 40)
        random_id = self.choice(
            [
                self.chars(string.digits, 20, 30),
                str(uuid.UUID(int=self.getrandbits(128))),
            ]
        )
        return self.choice(
            [
                self.assigned(
                    self.choice([self.digest(), self.key(), random_id]), _HARMLESS_NAMES
                ),
                self.in_prose(
                    self.choice([self.digest(), random_id]),
                    ["commit ", "checksum ", "sha1 ", "", ""],
                ),
                self.assigned(self.choice(_PLACEHOLDERS), _SECRET_NAMES),
                self.assigned(
                    self.choice(
                        [masked_value, self.identifier(2), f"ghp_{masked_value}"]
                    ),
                    _SECRET_NAMES,
                ),
                self.assigned(
                    self.choice([self.word(8, 24), self.identifier(2), random_id]),
                    _NEUTRAL_NAMES,
                ),
                self.in_prose(
                    self.choice([self.identifier(5), "-" * self.randint(20, 70)]),
                    ["", "", "the key "],
                ),
                self.in_prose(self.word(20, 40), ["", "", "", "a secret "]),
                self.in_prose(self.word(20, 26)),
                self.armoured(_PUBLIC_BLOCKS),
                self.in_url(
                    self.choice(
                        [
                            f"{self.randint(80, 9_999)}/{self.identifier(2)}",
                            "password@localhost",
                        ]
                    )
                ),
            ]
        )

    def chars(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def digest(self) -> str:
        return "".join(
            self.choices(
                self.choice([_HEX, _HEX, _HEX.upper()]), k=self.choice([24, 32, 40, 64])
            )
        )

    def key(self) -> str:
        return self.chars(_BASE62 + self.choice(["", "+/", "-_"]), 20, 64)

    def issued_key(self) -> str:
        body = self.chars(_BASE62, 24, 48)
        prefixed_key = (
            self.choice(["ghp_", "sk-", "sk_live_", "xoxb-", "AIza", "glpat-", "eyJ"])
            + body
        )
        access_key = "AKIA" + self.chars(string.ascii_uppercase + "234567", 16, 16)
        jwt = (
            f"eyJ{self.chars(_BASE62, 17, 40)}.eyJ{self.chars(_BASE62, 20, 120)}.{body}"
        )
        return self.choice([prefixed_key, prefixed_key, access_key, jwt])

    def word(self, min_length: int, max_length: int) -> str:
        apply_case = self.choice([str, str, str.capitalize, str.upper])
        return apply_case(
            self.chars("aaeeeiioouttnnssrrhhldcmgb", min_length, max_length)
        )

    def identifier(self, min_parts: int) -> str:
        parts = self.choices(_NAME_PARTS, k=self.randint(min_parts, min_parts + 2))
        joined = self.choice("_-/").join(parts)
        return self.choice(
            [
                joined,
                joined.upper(),
                f"{joined}/2020/11",
                parts[0] + "".join(map(str.title, parts[1:])),
            ]
        )

    def prose(self) -> str:
        return "".join(f"{self.word(2, 9)} " for _ in range(self.randint(0, 5)))

    def assigned(self, value: str, names: list[str]) -> tuple[str, str, str]:
        opening, closing = self.choice(_ASSIGNMENTS)
        return (
            value,
            self.prose() + opening.format(self.choice(names)),
            f"{closing} {self.prose()}",
        )

    def in_prose(self, value: str, prefixes: list[str] = ("",)) -> tuple[str, str, str]:
        return value, self.prose() + self.choice(prefixes), f" {self.prose()}"

    def in_url(self, value: str) -> tuple[str, str, str]:
        return self.in_prose(
            value, [f"{scheme}://{self.word(3, 9)}:" for scheme in _SCHEMES]
        )

    def armoured(self, block_types: list[str]) -> tuple[str, str, str]:
        block_type = self.choice(block_types)
        lines = [self.chars(_BASE62 + "+/", 64, 64) for _ in range(self.randint(1, 6))]
        block = "\n".join(
            [f"-----BEGIN {block_type}-----", *lines, f"-----END {block_type}-----"]
        )
        return self.choice(
            [self.in_prose(block), self.assigned(block, ["key", *_NEUTRAL_NAMES])]
        )
