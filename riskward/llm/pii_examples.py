"""A small labelled PII seed dataset for users who have no annotated text of their own. All values are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from riskward.llm.tagger import CUES
from riskward.runtime.small import create_local_df

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# Prefix templates and value templates for each PII kind. Placeholders: # is a digit, ^ an uppercase letter,
# ~ a word, * a capitalised word, and {name} a word from CUES[name].
_TEMPLATES_BY_KIND = {
    "name": (
        [
            "{title}. ",
            "{title} ",
            "My name is ",
            "Name: ",
            "Dear ",
            "Patient: ",
            "signed ",
            "Regards, ",
            "contact ",
        ],
        ["* *", "* *", "* ^. *", "* *-*", "*"],
    ),
    "address": (
        ["", "lives at ", "Address: ", "ship to "],
        ["## * {street}", "### * {street}", "#### * * {street}"],
    ),
    "birth_date": (
        ["born on ", "born ", "date of birth: ", "DOB ", "birthday is "],
        [
            "##/##/19##",
            "19##-##-##",
            "#.#.19##",
            "{month} ##, 19##",
            "## {month} 19##",
            "{month} #, 19##",
        ],
    ),
    "id_number": (["", "SSN ", "social security number is "], ["###-##-####"]),
    "account": (
        ["IBAN ", "account number ", "passport no. ", "Passport: "],
        ["^^####################", "^########"],
    ),
    "phone": (
        ["", "", "call ", "Tel: ", "phone number is "],
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+# (###) ###-####",
            "+## ## #### ####",
        ],
    ),
    "email": (
        ["", "", "write to ", "contact "],
        [
            "~@~.com",
            "~.~@~.~.org",
            "~.##@~#.~.net",
            "~ [at] ~ [dot] com",
            "~ (at) ~ (dot) org",
            "~[at]~.com",
        ],
    ),
}

# Templates for non-PII text that resembles PII or follows the same cue words.
_HARD_NEGATIVES = [
    *"#|##|###|####|#####|#########|################|#.#|#.#.#|###.###.#.##".split("|"),
    *"##:##|$##.##|##%|####-####|(####)".split("|"),
    *"* *|* * *|the * *, Version #.#|^^ ^^-^^ #.#|^^^^^ ^^^ ^^^^|~@~|~.com|~ = ~|ISBN ###-#-##-######-#".split(
        "|"
    ),
    *"* * * * *|* * * * * * * *|* * * * * * * * * * * * * *|*. *. *. *|^. *|~. ^. *|~. ^ ~|*. ^. *|is. ^ ~".split(
        "|"
    ),
    *"on {month} ##, 20##|since 20##-##-##|##/##/20##|## {month}|page ## *|{street}|* {street}|{street}. *".split(
        "|"
    ),
    *"the name of|name is ~|born in *|call ~|contact ~|dear ~|account for|at ~|is *|## ~ st|no. ###|+##".split(
        "|"
    ),
]

# Templates for the filler words around a value. Entries are repeated to set their sampling weights.
_FILLERS = (
    ["~ "] * 24
    + ["~, "] * 2
    + ["~. * "] * 3
    + ["~. {link} ", "* ", "is ", "on ", "at. * ", "^^^ ", "| "]
)


def generate_seed_examples(
    spark: SparkSession, count: int = 2_400, seed: int = 0
) -> DataFrame:
    """Generate ``text`` and ``spans`` rows with synthetic PII and hard negatives embedded in random words."""
    generator = _ExampleGenerator(seed)
    return create_local_df(
        spark,
        [generator.example() for _ in range(count)],
        f"text string, spans {SPANS_TYPE}",
    )


class _ExampleGenerator(random.Random):
    def example(self) -> tuple[str, list]:
        if self.random() < 0.05:
            return (
                self.fill(
                    self.choice(["*", "*.", "~", "^^^", "* ~", "* *", "* ~ ~.", "###"])
                ),
                [],
            )
        if self.random() < 0.5:
            return (
                self.prose() + self.fill(self.choice(_HARD_NEGATIVES)) + self.sequel(),
                [],
            )
        kind = self.choice(list(_TEMPLATES_BY_KIND))
        prefix, value = (
            self.fill(self.choice(templates)) for templates in _TEMPLATES_BY_KIND[kind]
        )
        left_context = self.prose() + prefix
        return left_context + value + self.sequel(), [
            (kind, len(left_context), len(left_context) + len(value))
        ]

    def word(self) -> str:
        return "".join(
            self.choices("aaeeeiioouttnnssrrhhldcmgbé", k=self.randint(2, 9))
        )

    def fill(self, template: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            if match[1]:
                return self.choice(CUES[match[1]].split()).title()
            letter = self.choice(string.ascii_uppercase)
            digit = self.choice(string.digits)
            word = self.word()
            return {"#": digit, "^": letter, "~": word, "*": word.title()}[match[0]]

        return re.sub(r"[#^~*]|\{(\w+)\}", expand_placeholder, template)

    def prose(self) -> str:
        return self.fill("".join(self.choices(_FILLERS, k=self.randint(0, 5))))

    def sequel(self) -> str:
        return self.choice(
            [
                self.fill(template) + self.prose()
                for template in (" ~ ", " ~ ", ", ~ ", ". * ")
            ]
            + ["", "."]
        )
