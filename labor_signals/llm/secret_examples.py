"""Synthetic credentials and hard negatives for training the secret tagger.

A corpus has no labels for the secrets that regex patterns miss, so training injects random values
into real excerpts, in contexts where secrets typically leak. None of these values is a real secret.
"""

import random
import re
import string

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

# Contexts that identify even a short value as a secret.
_KEYWORD_CONTEXTS = (
    'password = "{}"',
    "passwd: {}",
    "pwd={}",
    "passphrase: '{}'",
    "the password is {}",
    '"client_secret": "{}",',
    'token = "{}"',
    "api_key={}",
    "export ACCESS_KEY={}",
    "credentials = '{}'",
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "login --password {}",
    "postgres://admin:{}@db.example.com/main",
    "https://deploy:{}@git.example.org/app",
)
# Contexts where a key can only be detected by its shape. `$` is a random identifier.
_NEUTRAL_CONTEXTS = ("{}", '"{}"', "{},", "({})", "{}.", "$('{}')", '$ = "{}"', "$: {}")
# Service-specific API key prefixes.
_KEY_PREFIXES = ("", "", "", "", "ghp_", "sk_live_", "AIza")
# Values that resemble credentials but are not. `9` is a random digit and `~` a random hex digit.
_HARD_NEGATIVE_TEMPLATES = (
    "9999999999999999",
    "+9 (999) 999-9999",
    "999.99.999.9",
    "9999-99-99T99:99:99Z",
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    "color: #~~~~~~;",
    "version 9.99.9",
    "user.99@mail9.example.com",
    "https://example.com/page/99999?lang=en",
    "timeout = 999",
    'name = "example"',
    "parseHttpResponseHeaders(utf8)",
    "MAX_RETRY_COUNT=9",
    "the password is wrong",
    "the token has expired",
    "a well kept secret remains",
    "password = None",
)
# Source code templates. Each `$` is a random identifier built from `_IDENTIFIER_WORDS`.
_CODE_TEMPLATES = (
    "class $($):",
    "def $(self, $, $=None):",
    "except ($, $) as $:",
    "except $:",
    'raise $("bad $: %r" % $)',
    "from $.$ import $, $",
    "self.$ = $",
    "$ = $.$($, $)",
    "if $ is not None and $ != $:",
    "return $[$]",
    "$: $ = $",
    """__all__ = ["$", '$', "$"]""",
    "{'$': $, $: '$'}",
    "# $ is a $, see $.",
    "$(user, password, $)",
    "# See https://$.org/$/$99999 or //$/$9999",
    "'$/$' or \"/$/$.$\"",
    "for token in $: yield $",
    "const $ = new $();",
    "public static $ $($ $) {",
    "#define $ $",
    '<$ name="$">',
)
_IDENTIFIER_WORDS = """
    abstract async attribute auth base64 buffer client config connection content context cookie
    decode digest error exception factory file handler header http https index int32 invalid io ipv6
    item json key list manager md5 message name not object options os parser password proxy reader
    request response runtime secret server sha256 socket ssl stream timeout token type unicode url
    utf8 value warning x509 xml""".split()
_SECRET_ASSIGNMENT = re.compile(r"""(?i)(password|secret|token|key)["']? *[:=]""")


def inject_synthetic_secret(
    excerpt: str, rng: random.Random
) -> tuple[str, list[tuple[int, int]]]:
    """Insert a hard negative, code and (75% of the time) a secret; return text and secret spans."""
    words = excerpt.split(" ")
    for negative in (
        _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng),
        _random_code(rng),
    ):
        words.insert(rng.randint(0, len(words)), negative)
    if rng.random() < 0.25:
        return " ".join(words), []
    context = rng.choice(_KEYWORD_CONTEXTS)
    secret = _key(rng)
    if (draw := rng.random()) < 0.3:
        context = _fill_template(rng.choice(_NEUTRAL_CONTEXTS), rng)
    elif draw < 0.6:
        secret = _random_password(rng)
    insert_idx = rng.randint(0, len(words))
    before = " ".join([*words[:insert_idx], ""])
    after = " ".join(["", *words[insert_idx:]])
    start = len(before) + context.index("{}")
    return before + context.format(secret) + after, [(start, start + len(secret))]


def _random_text(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _key(rng: random.Random) -> str:
    candidates = (
        rng.choice(_KEY_PREFIXES) + _random_text(rng, _ALPHANUMERIC, 20, 48),
        _random_text(rng, _ALPHANUMERIC + "+/", 32, 64),
        _random_text(rng, rng.choice((_HEX, _HEX.upper())), 24, 64),
        "AKIA" + _random_text(rng, string.ascii_uppercase + string.digits, 16, 16),
        ".".join(_random_text(rng, _ALPHANUMERIC + "_", 20, 40) for _ in range(3)),
    )
    return rng.choices(candidates, weights=(4, 2, 2, 1, 1))[0]


def _random_password(rng: random.Random) -> str:
    word = _random_text(rng, string.ascii_lowercase, 5, 10) + _random_text(
        rng, string.digits, 1, 4
    )
    return rng.choice(
        (word, word.capitalize(), _random_text(rng, _ALPHANUMERIC, 8, 18))
    )


def _fill_template(template: str, rng: random.Random) -> str:
    alphabets = {"9": string.digits, "~": _HEX}
    chars = (rng.choice(alphabets.get(char, char)) for char in template)
    return "".join(_random_identifier(rng) if char == "$" else char for char in chars)


def _random_code(rng: random.Random) -> str:
    """Generate code, skipping assignments to names like `token` that the patterns would flag."""
    lines = (
        _fill_template(template, rng)
        for template in rng.choices(_CODE_TEMPLATES, k=rng.randint(0, 4))
    )
    return "\n".join(line for line in lines if not _SECRET_ASSIGNMENT.search(line))


def _random_identifier(rng: random.Random) -> str:
    first, *rest = words = rng.choices(
        _IDENTIFIER_WORDS, k=rng.choice((1, 1, 2, 2, 2, 3, 3, 4, 5))
    )
    camel_suffix = "".join(map(str.capitalize, rest))
    camel_case_names = (
        first.capitalize() + camel_suffix,
        first.upper() + camel_suffix,
        first + camel_suffix,
    )
    snake_case_names = ("_".join(words), "_".join(words).upper(), "".join(words))
    return rng.choice(("", "", "", "_")) + rng.choice(
        (*camel_case_names, *snake_case_names)
    )
