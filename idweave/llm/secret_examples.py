"""Generate synthetic training data for a corpus that has no labelled findings yet.

Random credentials in common formats and realistic false positives are inserted into excerpts
of the corpus. All values are synthetic; none is a real credential.
"""

from __future__ import annotations

import re
from random import Random
from string import ascii_letters, ascii_uppercase, digits
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from idweave.kernels.arrays import Batches
from idweave.llm.frames import bounded_sample, sanitize_utf8
from idweave.llm.secret_candidates import CONTEXT_CHARACTERS, find_candidates

_FINDING_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["value", "before", "after", "path"], pa.string()),
        "is_secret": pa.bool_(),
    }
)
_HEX = digits + "abcdef"
_ALPHANUMERIC = ascii_letters + digits

# Key formats as (prefix, alphabet, suffix length).
_ISSUED_FORMATS = (
    ("AIza", _ALPHANUMERIC + "_-", 35),
    ("AKIA", ascii_uppercase + "234567", 16),
    ("ASIA", ascii_uppercase + digits, 16),
    ("eyJ", _ALPHANUMERIC + "_-", 120),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk_live_", _ALPHANUMERIC, 24),
)
# Context templates for credentials and for digests or IDs, followed by common credential placeholders.
_SECRET_TEMPLATES = (
    "Authorization: Bearer {}",
    "DB_PASSWORD={}",
    '"api_key": "{}"',
    "client_secret: {}",
    "password={}",
    "postgres://app:{}@db.example.com/app",
    "secret_access_key = {}",
    'token = "{}"',
)
_DIGEST_TEMPLATES = (
    "checksum: {}",
    "commit {}",
    'etag = "{}"',
    "https://example.com/revision/{}",
    "request id {}",
    "sha256={}",
)
_PLACEHOLDERS = (
    "${DB_PASSWORD}",
    "********",
    "0123456789abcdef0123456789abcdef",
    "<insert-token-here>",
    "YOUR_API_KEY_HERE",
    "changeme",
    "os.environ.get(name)",
    "settings.SECRET_KEY",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
)
_LIVE_PATHS = (
    ".env",
    "app/settings.py",
    "config/production.yaml",
    "deploy/secrets.ini",
)
_SAMPLE_PATHS = (
    "README.md",
    "docs/setup.md",
    "package.lock",
    "tests/fixtures/sample.json",
)


def generate_synthetic_findings(
    docs: DataFrame,
    count: int = 6000,
    text_col: str = "text",
    path_col: str | None = "source",
) -> DataFrame:
    """Generate about ``count`` findings (value, before, after, path, is_secret) from at most ``count`` documents.

    Output is deterministic for given texts and paths. Null texts are treated as empty, and an empty
    input produces findings without corpus context.
    """
    text = F.coalesce(sanitize_utf8(docs[text_col]), F.lit(""))
    start = (
        F.pmod(
            F.hash(text), F.greatest(F.length(text) - 3 * CONTEXT_CHARACTERS, F.lit(1))
        )
        + 1
    )
    path = sanitize_utf8(docs[path_col] if path_col else F.lit(None))
    excerpts = docs.select(
        F.substring(text, start, 3 * CONTEXT_CHARACTERS).alias("excerpt"),
        path.alias("path"),
    )
    pool = bounded_sample(excerpts, count).agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("pool")
    )
    return pool.mapInArrow(
        lambda batches: _generate(count, batches), from_arrow_schema(_FINDING_SCHEMA)
    )


def _generate(count: int, batches: Batches) -> Batches:
    for batch in batches:
        pool = batch["pool"][0].as_py() or [{"excerpt": "", "path": None}]
        findings = [
            row
            for seed in range(count)
            for row in _findings(Random(seed), **pool[seed % len(pool)])
        ]
        yield pa.RecordBatch.from_pylist(findings, _FINDING_SCHEMA)


def _findings(rng: Random, excerpt: str, path: str | None) -> list[dict]:
    """Insert one synthetic value into the excerpt and return the labelled candidates that overlap it."""
    is_secret = rng.random() < 0.5
    words = re.findall("[A-Za-z]{2,}", excerpt) or ["example", "access", "settings"]
    template, value = (
        _generate_secret(rng, words)
        if is_secret
        else _generate_false_positive(rng, words)
    )
    if rng.random() < 0.3:
        path = rng.choice(
            _LIVE_PATHS
            if rng.random() < (0.75 if is_secret else 0.25)
            else _SAMPLE_PATHS
        )
    prefix, suffix = template.split("{}")
    midpoint = len(excerpt) // 2
    before = f"{excerpt[:midpoint]} {prefix}"
    return [
        {
            "value": match.value,
            "before": match.before,
            "after": match.after,
            "path": path,
            "is_secret": is_secret,
        }
        for match in find_candidates(f"{before}{value}{suffix} {excerpt[midpoint:]}")
        if match.start < len(before) + len(value) and match.end > len(before)
    ]


def _random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def _generate_secret(rng: Random, words: list[str]) -> tuple[str, str]:
    """Return a context template and a synthetic credential to insert into it."""
    prefix, alphabet, length = rng.choice(_ISSUED_FORMATS)
    api_key = prefix + _random_string(rng, alphabet, length)
    template = rng.choice(_SECRET_TEMPLATES)
    pem_body = "\n".join(
        _random_string(rng, _ALPHANUMERIC + "+/", 64) for _ in range(rng.randint(2, 8))
    )
    weighted_options = [
        (6, "{}", api_key),
        (2, template, api_key),
        (
            5,
            template,
            _random_string(
                rng,
                rng.choice([_HEX, _HEX, _HEX.upper()]),
                rng.choice([12, 16, 20, 32, 40, 64]),
            ),
        ),
        (3, template, _random_string(rng, _ALPHANUMERIC + "+/", rng.randint(20, 64))),
        (
            2,
            template,
            _random_string(rng, _ALPHANUMERIC + "!#$%&*", rng.randint(8, 20)),
        ),
        (1, template, rng.choice(words).title() + _random_string(rng, digits, 4) + "!"),
        (1, "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----", pem_body),
    ]
    return _sample_template_and_value(rng, weighted_options)


def _generate_false_positive(rng: Random, words: list[str]) -> tuple[str, str]:
    """Return a context template and a non-secret value designed to match the candidate patterns."""
    sampled_words = rng.choices(words, k=12)
    length = rng.choice([20, 20, 21, 22, 24, 28, 40])
    convert_case = rng.choice([str.lower, str.lower, str.upper, str.capitalize])
    weighted_options = [
        (6, "{}", convert_case("".join(sampled_words))[:length]),
        (2, "{}", convert_case(rng.choice("_-/").join(sampled_words))[:length]),
        (1, "{}", "".join(map(str.title, sampled_words))[:length]),
        (
            3,
            rng.choice(_DIGEST_TEMPLATES),
            _random_string(rng, _HEX, rng.choice([32, 40, 64])),
        ),
        (
            1,
            rng.choice(["{}", *_DIGEST_TEMPLATES]),
            str(UUID(int=rng.getrandbits(128))),
        ),
        (1, "{}", _random_string(rng, rng.choice([digits, "-", "_"]), length)),
        (
            1,
            "data:image/png;base64,{}",
            _random_string(rng, _ALPHANUMERIC + "+/", rng.randint(40, 400)),
        ),
        (3, rng.choice(_SECRET_TEMPLATES), rng.choice(_PLACEHOLDERS)),
        (2, rng.choice(_SECRET_TEMPLATES), convert_case(max(sampled_words, key=len))),
    ]
    return _sample_template_and_value(rng, weighted_options)


def _sample_template_and_value(
    rng: Random, weighted_options: list[tuple[int, str, str]]
) -> tuple[str, str]:
    ((_, template, value),) = rng.choices(
        weighted_options, [weight for weight, _, _ in weighted_options]
    )
    return template, value
