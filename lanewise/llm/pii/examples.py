"""Generate labelled training examples by inserting synthetic PII and hard negatives into unlabelled corpus text.

In a template, ``#`` is a digit, ``~`` a hex digit and ``^`` any letter or digit. ``<word>`` is a word from the corpus
and ``<byte>`` a number below 256. Only the part between ``{`` and ``}`` is labelled.
"""

import random
import re
import string
from collections.abc import Sequence

from lanewise.llm.pii.patterns import Span
from lanewise.llm.pii.training import Example

# Common formats for each kind of PII.
PII_TEMPLATES = {
    "email": [
        "{<word>@<word>.<tld>}",
        "{<word>.<word>@<word>.<tld>}",
        "{<word>.##@<word>#.<word>.<tld>}",
        "{<word>_<word>#@<word>-<word>.<tld>}",
        "{<word>[at]<word>.<tld>}",
        "{<word>(at)<word>(dot)<tld>}",
        "{<word> [at] <word> [dot] <tld>}",
    ],
    "ip": [
        "{<byte>.<byte>.<byte>.<byte>}",
        "{<byte>.<byte>.#.<byte>}",
        "{2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~}",
        "{200#:~~~::~~~~:~~~:~~~~}",
    ],
    "card": [
        "{################}",
        "{#### #### #### ####}",
        "{####-####-####-####}",
        "{#### ###### #####}",
    ],
    "phone": [
        "{+# (###) ###-####}",
        "{+## ## #### ####}",
        "{+###########}",
        "{(###) ###-####}",
        "{###-###-####}",
        "{###.###.####}",
        "{0## ### ####}",
    ],
    "secret": [
        'token = "{' + "~" * 40 + '}"',
        "api_key={" + "~" * 32 + "}",
        "secret: '{" + "^" * 28 + "}'",
        "{" + "~" * 36 + "}",
        "{" + "^" * 36 + "}",
    ],
}
# Hard negatives: numbers and symbols that are not PII.
NON_PII_TEMPLATES = [
    "#",
    "##",
    "###",
    "19##",
    "20##",
    "######",
    "#.#",
    "#.#.",
    "v#.##.#",
    "##.#%",
    "$##.##",
    "#,###",
    "#,###,###",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#.0#.20##",
    "1#:##",
    "1#:##:##",
    "19##-19##",
    "(19##)",
    "[##]",
    "##-##",
    "#.#####",
    "# + ## = ##",
    "<word>##",
    "@<word>",
    "<word>.<tld>",
    "www.<word>.<tld>",
    "https://<word>.<tld>/<word>/####",
    "<word>_<word>",
    "<word>-<word>",
    "(<word>)",
    "[<word>]",
    '<word> = "<word>"',
    "<word>: <word>",
    "at",
    "dot",
]
TOP_LEVEL_DOMAINS = ["com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk"]

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "~": string.digits + "abcdef",
    "^": string.digits + string.ascii_letters,
}
# Sampling weights for the delimiter pairs placed around a value.
_DELIMITER_WEIGHTS = {
    ("", ""): 20,
    ("", "."): 3,
    ("", ","): 3,
    ("(", ")"): 1,
    ("<", ">"): 1,
    ("", "!"): 1,
}
# Without this cap, training windows in scripts that have no spaces would contain almost no labelled values.
_MAX_WORD_LENGTH = 32
_FALLBACK_TEXT = "Please write to the office, or call us during the day if something is unclear. We are glad to help."


def generate_synthetic_examples(
    texts: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Return short excerpts of ``texts`` with a few synthetic values inserted. Words that may be PII are excluded."""
    rng = random.Random(seed)
    raw_words = re.findall(r"\S+\s?", " ".join([*texts, _FALLBACK_TEXT, ""]))
    words = [
        word[-_MAX_WORD_LENGTH:] for word in raw_words if not re.search(r"[\d@]", word)
    ]
    names = [word.lower() for word in re.findall("[A-Za-z]{2,12}", "".join(words))]
    choices = _PLACEHOLDER_ALPHABETS | {
        "<word>": names,
        "<tld>": TOP_LEVEL_DOMAINS,
        "<byte>": [str(byte) for byte in range(256)],
    }

    def maybe_uppercase(text: str) -> str:
        return text.upper() if rng.random() < 0.08 else text

    def fill_template(template: str) -> str:
        return maybe_uppercase(
            re.sub(
                r"[#~^]|<\w+>", lambda match: rng.choice(choices[match[0]]), template
            )
        )

    def generate_example() -> Example:
        text = ""
        spans = []
        position = rng.randrange(len(words))
        for kind in rng.choices(
            [*PII_TEMPLATES, None], weights=[3, 2, 2, 3, 2, 9], k=4
        ):
            n_words = rng.choice([0, 1, 2, 3, 5, 8])
            text = text + maybe_uppercase("".join(words[position : position + n_words]))
            position = position + n_words
            prefix, *value_parts = re.split(
                "[{}]",
                fill_template(rng.choice(PII_TEMPLATES.get(kind, NON_PII_TEMPLATES))),
            )
            opening, closing = rng.choices(
                list(_DELIMITER_WEIGHTS), _DELIMITER_WEIGHTS.values()
            )[0]
            text += opening + prefix
            if value_parts:
                spans.append(Span(kind, len(text), len(text) + len(value_parts[0])))
            text += (
                "".join(value_parts)
                + closing
                + rng.choices(" \n", [9, 1])[0]
                + words[position % len(words)]
            )
        return text, spans

    return [generate_example() for _ in range(n_examples)]
