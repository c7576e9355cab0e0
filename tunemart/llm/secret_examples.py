"""Synthetic labelled passages for training the secret tagger.

Real credentials must not end up in training data, and corpora do not label them. Instead, random
strings in well-known credential formats are inserted into real text, along with similar-looking
non-secrets as hard negatives. None of the generated values is a real credential.
"""

import string
from collections.abc import Iterator, Sequence
from random import Random

_ALPHANUMERIC = string.ascii_letters + string.digits
_ALPHABETS = {
    "mixed": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "urlsafe": _ALPHANUMERIC + "-_",
    "password": _ALPHANUMERIC + "!#$%&*@",
    "upper": string.ascii_uppercase + string.digits,
    "lower": string.ascii_lowercase + string.digits,
    "letters": string.ascii_lowercase,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "digits": string.digits,
}

# In the formats below, "{hex:8-12}" is 8 to 12 random characters and "{word}" is a corpus word.
_UUID = "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}"
# Formats that are secrets regardless of context.
_KNOWN_SECRET_FORMATS = (
    "ghp_{mixed:36}",
    "gho_{mixed:36}",
    "github_pat_{mixed:22}_{mixed:59}",
    "glpat-{mixed:20}",
    "xoxb-{digits:11-13}-{digits:11-13}-{mixed:24}",
    "xoxp-{digits:11-13}-{mixed:24-32}",
    "sk_live_{mixed:24-40}",
    "sk-{mixed:32-48}",
    "npm_{mixed:36}",
    "hf_{mixed:34}",
    "AIza{urlsafe:35}",
    "AKIA{upper:16}",
    "eyJ{mixed:17-33}.eyJ{mixed:24-90}.{urlsafe:43}",
    "{mixed:28-48}",
)
# Formats that are secrets only when the surrounding context indicates it.
_SECRET_VALUE_FORMATS = (
    "{hex:16-64}",
    "{HEX:16-64}",
    "{mixed:8-40}",
    "{base64:40}",
    "{base64:22-86}==",
    "{urlsafe:20-43}",
    "{lower:10-32}",
    "{upper:12-32}",
    "{mixed:2-6}{password:4-8}{mixed:2-6}",
    "{letters:5-9}{digits:2-4}",
    _UUID,
)
_SECRET_NAMES = (
    "password passwd pwd pass passphrase secret token apikey api_key api-key access_key secret_key "
    "private_key client_secret auth_token access_token db_password credential auth "
    "dbPassword apiKey clientSecret"
).split()
_NON_SECRET_NAMES = (
    "id name user host port version commit checksum etag path color size {word}".split()
)
_ASSIGNMENT_OPERATORS = (" = ", "=", ": ", ":", " := ", " => ")
_CONTEXT_PHRASES = (
    ("Authorization: Bearer ", ""),
    ("Authorization: Basic ", ""),
    ("the password is ", ""),
    ("my token is ", ""),
    ("--password ", ""),
    ("--token ", ""),
    ("{letters:4-10}://{word}:", "@{word}.example.com/{word}"),
    ("https://{word}.example.com/{word}?access_token=", "&page={digits:1}"),
)
_NON_SECRET_FORMATS = (
    "{word}",
    "{word}_{word}",
    "{word}-{word}",
    "{word}{digits:1-2}",
    "{digits:1-6}",
    "{digits:9-19}",
    "{digits:1-3}.{digits:1-3}.{digits:1-3}.{digits:1-3}",
    "{digits:4}-{digits:2}-{digits:2}T{digits:2}:{digits:2}:{digits:2}Z",
    "+{digits:1} ({digits:3}) {digits:3}-{digits:4}",
    "v{digits:1}.{digits:1-2}.{digits:1}",
    "{word}.{digits:2}@mail{digits:1}.example.com",
    "https://{word}.example.org/{word}/{digits:3-6}?ref={word}",
    "https://{word}.example.org/watch?v={mixed:8-11}",
    "/usr/{word}/{word}.py",
    "#{hex:6}",
    "{hex:7-40}",
    "{upper:4-10}",
    "get{Word}{Word}{Word}",
    "{Word}{Word}",
    _UUID,
)
_PLACEHOLDERS = (
    "None",
    "null",
    "true",
    "false",
    "********",
    "<{word}>",
    "${{{WORD}}}",
    "",
)
_MAX_WORD_LENGTH = 24


def generate_synthetic_examples(
    corpus: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, list]]:
    """Yield ``count`` passages built from ``corpus``, each with the code point spans of its secrets."""
    generator = _ExampleGenerator(corpus, Random(seed))
    for _ in range(count):
        before, secret, after = generator.passage()
        yield before + secret + after, (
            [(len(before), len(before + secret))] if secret else []
        )


class _ExampleGenerator(string.Formatter):
    def __init__(self, corpus: Sequence[str], rng: Random):
        self._random, self._pick = rng, rng.choice
        # Exclude words that could be secrets themselves, since they would be mislabelled.
        self._words = [
            word
            for text in corpus
            for word in text.split()
            if len(word) <= _MAX_WORD_LENGTH and not any(map(str.isdigit, word))
        ]
        self._words += [self.format("{letters:1-12}") for _ in range(500)]

    def get_value(self, key, args, kwargs):
        if key in _ALPHABETS:
            return _ALPHABETS[key]
        word = self._pick(self._words).strip(string.punctuation) or "x"
        return {"word": word.lower(), "Word": word.title(), "WORD": word.upper()}[key]

    def format_field(self, value, format_spec):
        if not format_spec:
            return value
        length_bounds = [int(bound) for bound in format_spec.split("-")]
        return "".join(
            self._random.choices(
                value, k=self._random.randint(length_bounds[0], length_bounds[-1])
            )
        )

    def passage(self) -> tuple[str, str, str]:
        """Generate a passage as ``(before, secret, after)``. The secret may be empty."""
        make_template = self._pick(
            [self._secret, self._secret, self._decoy, self._decoy, self._mention]
        )
        prefix, secret, suffix = map(self.format, make_template())
        if self._random.random() < 0.2:
            return (
                f"{self._setting()}\n{prefix}",
                secret,
                f"{suffix}\n{self._setting()}",
            )
        suffix += self._pick(["", "", "", ".", ",", ";", "!!", ")"])
        separator = self._pick("    \n")
        return (
            f"{self._prose()}{separator}{prefix}",
            secret,
            f"{suffix}{separator}{self._prose()}",
        )

    def _secret(self) -> tuple[str, str, str]:
        random_value = self._random.random()
        if random_value < 0.3:
            return "", self._pick(_KNOWN_SECRET_FORMATS), ""
        if random_value < 0.33:
            return (
                "-----BEGIN PRIVATE KEY-----\n",
                "{base64:64}\n{base64:64}",
                "\n-----END",
            )
        value = self._pick(
            self._pick(
                [_SECRET_VALUE_FORMATS, _SECRET_VALUE_FORMATS, _KNOWN_SECRET_FORMATS]
            )
        )
        prefix, suffix = (
            self._pick(_CONTEXT_PHRASES)
            if random_value < 0.55
            else self._assigned(_SECRET_NAMES)
        )
        return prefix, value, suffix

    def _decoy(self) -> tuple[str, str, str]:
        prefix, suffix = self._pick([("", ""), self._assigned(_NON_SECRET_NAMES)])
        return prefix + self._pick(_NON_SECRET_FORMATS), "", suffix

    def _mention(self) -> tuple[str, str, str]:
        if self._random.random() < 0.6:
            return (
                self._pick(_SECRET_NAMES) + self._pick(["", " is", " is {word}"]),
                "",
                "",
            )
        prefix, suffix = self._assigned(_SECRET_NAMES)
        return prefix + self._pick(_PLACEHOLDERS), "", suffix

    def _assigned(self, names: Sequence[str]) -> tuple[str, str]:
        name = self._pick(names)
        quote = self._pick(["", "", '"', '"', "'"])
        name = self._pick([name, name, name.upper(), quote + name + quote])
        return name + self._pick(_ASSIGNMENT_OPERATORS) + quote, quote

    def _setting(self) -> str:
        prefix, suffix = self._assigned(_NON_SECRET_NAMES)
        return self.format(prefix + self._pick(_NON_SECRET_FORMATS) + suffix)

    def _prose(self) -> str:
        start = self._random.randrange(len(self._words))
        return " ".join(self._words[start : start + self._random.randint(0, 8)])
