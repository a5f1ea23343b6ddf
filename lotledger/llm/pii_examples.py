"""Synthetic training examples for bootstrapping a PII tagger when no labelled data is available.

All names, numbers and keys are generated from random syllables and characters and inserted into the
templates below, so the tagger learns context, word shape and label consistency across mentions.
"""

import random
import re
import string

Example = tuple[str, list[tuple[str, int, int]]]

# Honorifics and templates that introduce a person's name in English, German, French and Spanish.
TITLES = "Mr. Mrs. Ms. Dr. Prof. Mr Mrs Dr Professor Herr Herrn Frau Monsieur Madame Señor Señora Sr. Sra.".split()
NAME_TEMPLATES = (
    *(f"{title} {{surname}}" for title in TITLES),
    *(f"{title} {{name}}" for title in TITLES),
    "my name is {name}",
    "Name: {name}",
    "Dear {name},",
    "please contact {name}",
    "signed by {name}",
    "written by {name}",
    "the patient {name}",
    "Regards,\n{name}\n",
    "Sincerely,\n{name}\n",
    "mein Name ist {name}",
    "je m'appelle {name}",
    "me llamo {name}",
)
# Templates for account numbers and credentials.
ACCOUNT_TEMPLATES = (
    *(
        f"{prefix} {{account}}"
        for prefix in (
            "account",
            "account number",
            "passport",
            "customer no.",
            "Konto",
            "cuenta",
        )
    ),
    "IBAN {iban}",
    "SSN {ssn}",
    "SSN: {ssn}",
    "{long_number}",
    "{long_number}",
    "{long_number}",
)
SECRET_TEMPLATES = (
    *(f'{prefix} = "{{key}}"' for prefix in ("token", "secret", "api_key", "password")),
    *(
        f"{prefix}{{key}}"
        for prefix in ("token: ", "secret=", "key=", "API key ", "Bearer ")
    ),
    *(
        f"{prefix}{{password}}"
        for prefix in ("password: ", "password=", "my password is ", "Passwort: ")
    ),
)
# Hard negatives: templates with capital letters and digits but no PII.
NEGATIVE_TEMPLATES = (
    *(
        f"{prefix} {{thing}}"
        for prefix in (
            "in",
            "the",
            "of",
            "by",
            "is",
            "from",
            "der",
            "de",
            "la",
            "and",
            "to",
            "with",
        )
    ),
    "{thing} {thing}",
    "the {other} {other} {other}",
    "{thing} {thing} {thing} {thing} {thing}",
    "by {other} {other}",
    "is {other} {other}",
    "{other} {thing}",
    "{other} {other} {thing}",
    "{other}. {thing}",
    "{other}. {other} {thing}",
    "{other},\n{other} {thing}\n",
    "{thing}. {thing}. {thing}. {thing}. {thing}.",
    "{thing}s",
    "in {year}",
    "version {small}.{small}",
    "{code}-{code} {digit}.{digit}.",
    "{small} {small} {year}",
    "{year}-{digit}{digit}-{small}",
    "pages {digit}-{small}",
    "{amount}",
    "order {amount}",
    "commit {digest}",
    "checksum: {digest}",
    "{code}",
    "{word}{small}",
    "Note: {word}",
    "Title: {other} {other}",
    "{word} = {word}",
    '{word} = "{other}"',
    "{word} = {amount}",
)

_COMMON_WORDS = "the of and to in is it that for with as was on by at a der die und ist le la de et el que en".split()
_SYLLABLES = [
    onset + vowel
    for onset in "b br d f g k l m n p r s st t v z".split()
    for vowel in "aeiouéö"
]
_NOISE = "!!?*#-~"
_PLACEHOLDER_KINDS = {
    **dict.fromkeys(("name", "surname", "given", "possessive"), "person"),
    **dict.fromkeys(("account", "iban", "ssn", "long_number"), "account"),
    **dict.fromkeys(("key", "password"), "secret"),
}


def generate_training_examples(count: int = 1200, seed: int = 0) -> list[Example]:
    """Generate short texts annotated with (kind, start, end) PII spans. Half of them contain no PII."""
    rng = random.Random(seed)
    return [_generate_example(rng, index) for index in range(count)]


def _generate_example(rng: random.Random, index: int) -> Example:
    templates = rng.choices(NEGATIVE_TEMPLATES, k=rng.randint(2, 5))
    if index % 2:
        templates += [NAME_TEMPLATES[index // 2 % len(NAME_TEMPLATES)]]
        mentions = ["{surname}", "{surname}", "{possessive}"] + [
            "{name}",
            "{given}",
        ] * ("{name}" in templates[-1])
        templates += rng.choices(mentions, k=rng.choice((0, 0, 1, 1, 2, 3, 12)))
        pii_template = rng.choice(rng.choice((ACCOUNT_TEMPLATES, SECRET_TEMPLATES)))
        templates += [pii_template] + re.findall(r"\{\w+\}", pii_template) * (
            rng.random() < 0.3
        )
    rng.shuffle(templates)
    values = _generate_placeholder_values(rng)
    text = ""
    spans = []
    for template in templates:
        text += _generate_filler(rng)
        for i, part in enumerate(re.split(r"\{(\w+)\}", template)):
            value = (
                (
                    values.get(part)
                    or _generate_placeholder_values(rng)[part.replace("other", "thing")]
                )
                if i % 2
                else part
            )
            if i % 2 and part in _PLACEHOLDER_KINDS:
                spans.append(
                    (_PLACEHOLDER_KINDS[part], len(text), len(text) + len(value))
                )
            text += value
    text += _generate_filler(rng)
    if not spans and rng.random() < 0.2:
        text = text.replace(" ", rng.choice(_NOISE) * rng.randint(1, 3) + " ")
    return text.upper() if rng.random() < (0.05 if spans else 0.15) else text, spans


def _word(rng: random.Random, min_syllables: int = 1) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(min_syllables, 4)))


def _generate_filler(rng: random.Random) -> str:
    """Generate a few filler words with random sentence breaks and whitespace at both ends."""
    text, separator = "", " "
    for _ in range(rng.randint(2, 7)):
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.4 else _word(rng)
        text += separator + (word.capitalize() if separator[0] in ".!?" else word)
        separator = (
            rng.choice((". ", ". ", ". ", ".\n", "! ", "? ", ", ", ", "))
            if rng.random() < 0.4
            else " "
        )
    return text + separator


def _generate_placeholder_values(rng: random.Random) -> dict[str, str]:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    given_name = _word(rng, 2).capitalize()
    surname = _word(rng, 3).capitalize()
    digits = string.digits
    return {
        "name": f"{given_name} {surname}",
        "given": given_name,
        "surname": surname,
        "possessive": f"{surname}s",
        "account": random_string(digits, 7, 12),
        "iban": random_string(string.ascii_uppercase, 2, 2)
        + random_string(digits, 18, 22),
        "ssn": "-".join(random_string(digits, length, length) for length in (3, 2, 4)),
        "long_number": random_string(digits, 12, 19),
        "key": random_string(
            rng.choice((digits + "abcdef", digits + string.ascii_letters)), 20, 48
        ),
        "password": rng.choice((_word(rng, 2), _word(rng, 2).capitalize()))
        + random_string(digits, 1, 4),
        "thing": _word(rng).capitalize(),
        "word": _word(rng),
        "year": str(rng.randint(1900, 2030)),
        "digit": random_string(digits, 1, 1),
        "small": str(rng.randint(0, 300)),
        "amount": random_string(digits, 3, 10),
        "digest": random_string(digits + "abcdef", 7, 40),
        "code": random_string(string.ascii_uppercase, 1, 4)
        + random_string(digits, 0, 3),
    }
