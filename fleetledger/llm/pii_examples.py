"""Synthetic labeled sentences for training the span model when no annotated corpus is available.

Each sentence contains one generated value, either PII or a non-PII hard negative. In the masks,
``#`` is any digit, ``%`` a digit from 2 to 9, ``~`` a lowercase letter, ``^`` a hexadecimal digit,
``*`` a letter or digit, and ``!`` a check digit.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    lpad,
    pmod,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from fleetledger.llm.pii_candidates import (
    extract_digits,
    iban_remainder,
    luhn_remainder,
)

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": string.digits[2:],
    "~": string.ascii_lowercase,
    "^": string.digits + "abcdef",
    "*": string.ascii_letters + string.digits * 2,
}
_TEXT_PREFIXES = (
    "|Thanks again. |see below\n|und dann |Note: |comme prévu, |as we said |(|y luego "
)
_TEXT_SUFFIXES = "|.| today.|, thanks|\nNext line| and more|)|!| oder so"
_ROWS_PER_TASK = 20_000


class _ExampleTemplate(NamedTuple):
    """Pipe-delimited value masks and lead-in phrases for a PII ``kind`` (None for non-PII)."""

    kind: str | None
    masks: str
    leads: str


_EXAMPLE_TEMPLATES = (
    _ExampleTemplate(
        "email", "~~~~.~~~~~@~~~~~.org|~~~##@~~~~.~~~~.com", "|mail |contact: "
    ),
    _ExampleTemplate(
        "email",
        "~~~~~ [at] ~~~~~ [dot] com|~~~.~~~(at)~~~~.de|~~~~{at}~~~{dot}org",
        "|write to ",
    ),
    _ExampleTemplate("ip", "1##.%#.1##.%#|%#.1##.#.1##", "|client |IP: "),
    _ExampleTemplate(
        "ip",
        "2001:^^^:^^^^:^^^^:^^:^^^^:^^^:^^^^|fe80::^^^^:^^^:^^^^|2a0^:^^^^::^^",
        "|host ",
    ),
    _ExampleTemplate(
        "card",
        "4##############!|%##############!|5### #### #### ###!",
        "|card |paid by visa ",
    ),
    _ExampleTemplate(
        "card",
        "37## ###### ####!|34############!|4###.####.####.###!|4###########!",
        "|amex ",
    ),
    _ExampleTemplate(
        "card",
        "4### #### #### ####|5###-####-####-####|4###############",
        "card |Karte: |visa no. ",
    ),
    _ExampleTemplate(
        "phone", "+1 (%##) %##-####|+49 %# #######|+33 % ## ## ## ##", "|call |Tel. "
    ),
    _ExampleTemplate(
        "phone",
        "(%##) %##-####|%##-%##-####|%##.%##.####|0% ## ## ## ##",
        "|call |phone: |at ",
    ),
    _ExampleTemplate(
        "phone",
        "0%# #######|(0%##) ######|0%##/######|0%# #### ####",
        "|Tel. |mobile |fax: ",
    ),
    _ExampleTemplate(
        "phone",
        "%##-####|%## ### ###|%## ## ## ##",
        "call |phone: |teléfono |call me on ",
    ),
    _ExampleTemplate(
        "iban",
        "DE!! #### #### #### #### ##|FR!!#######################",
        "|IBAN |account: ",
    ),
    _ExampleTemplate(
        "iban",
        "GB!! WEST #### #### #### ##|ES!! #### #### #### #### ####",
        "|pay to |cuenta ",
    ),
    _ExampleTemplate(
        "national_id",
        "1##-%#-%###|4##-%#-%###|5##-%#-%###",
        "|SSN |social security number ",
    ),
    _ExampleTemplate(
        "national_id", "1##%#%###|4## %# %###", "SSN: |taxpayer number |ssn "
    ),
    _ExampleTemplate(
        "secret",
        f"ghp_#{'*' * 35}|sk-#{'*' * 31}|xoxb-###########-{'*' * 24}",
        "|use |key ",
    ),
    _ExampleTemplate(
        "secret",
        f"{'^' * 40}|{'^' * 32}|#{'*' * 27}",
        'token = "|api_key: |Bearer |SECRET=|token ',
    ),
    _ExampleTemplate(
        "secret", "~~~~~~##|*#**~***$*|~#~#~~##~~~~", 'password: |pwd=|password = "'
    ),
    _ExampleTemplate(
        None,
        "20##-0%-1#|1#.0%.20##|19##-20##|20##-1#-2# 1#|19## 19## 20##",
        "|on |dated |years ",
    ),
    _ExampleTemplate(None, "1#:%#:%#|0#:1#:%#|1:%:1#", "|at |ratio "),
    _ExampleTemplate(
        None, "%#|%##|%###|%####|%.#|%#.##|%#-%#|1##-2##|%#/%#", "|about |pages |only "
    ),
    _ExampleTemplate(
        None,
        "%# ### ###|%##.###.###|%## ###.##|%# %# %# %#|%# ###",
        "|total |$|about |score ",
    ),
    _ExampleTemplate(None, "1#.#.%###.%##|#.#.%##1.#", "|version |build |v"),
    _ExampleTemplate(
        None,
        "978-#-###-#####-#|978##########|9###############",
        "|ISBN |order |tracking ",
    ),
    _ExampleTemplate(
        None,
        "%########|1############|################|%#####-####",
        "|id |invoice |no. ",
    ),
    _ExampleTemplate(
        None,
        "%##-%##-####|%##-%#-%###|####-####-####-####",
        "order |part |SKU |serial |ticket ",
    ),
    _ExampleTemplate(
        None, f"{'^' * 40}|{'^' * 32}|{'^' * 64}", "|commit |sha256: |md5=|checksum "
    ),
    _ExampleTemplate(
        None,
        "^^^^^^^^-^^^^-4^^^-a^^^-^^^^^^^^^^^^|~~~~~_~~~~~~_20##_~~~~~#",
        "|id |file ",
    ),
    _ExampleTemplate(
        None,
        "~~~~/20##/0%/~~~~~-~~~-~~~~~~|/~~~/~~~~~/~~~~~~#/~~~~~~",
        "|example.org/|see ",
    ),
    _ExampleTemplate(None, "PO## #### ####|AB############", "|order |ref "),
    _ExampleTemplate(
        None,
        "~~~~~~~~|~~~~~~|<~~~~~~~~>|~~~~~_~~~~()",
        "password: |token = |the secret: ",
    ),
)


def generate_synthetic_examples(spark: SparkSession, num_rows: int = 9000) -> DataFrame:
    """Generate a deterministic dataset of ``text`` and its labeled PII ``spans``."""
    templates = array(
        *[lit(list(template)).cast("array<string>") for template in _EXAMPLE_TEMPLATES]
    )
    template = get(templates, (col("id") % len(_EXAMPLE_TEMPLATES)).cast("int"))
    sampled_df = spark.range(
        num_rows, numPartitions=num_rows // _ROWS_PER_TASK + 1
    ).select(
        template[0].alias("kind"),
        concat(
            _pseudorandom_choice(lit(_TEXT_PREFIXES), "opening"),
            _pseudorandom_choice(template[2], "lead"),
        ).alias("lead"),
        _fill_placeholders(_pseudorandom_choice(template[1], "mask")).alias("value"),
        _pseudorandom_choice(lit(_TEXT_SUFFIXES), "ending").alias("ending"),
    )
    start = length("lead")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return sampled_df.select(
        concat("lead", _with_check_digits(col("value")), "ending").alias("text"),
        array_compact(array(when(col("kind").isNotNull(), span))).alias("spans"),
    )


def _pseudorandom_index(count: Column | int, salt: Column | str) -> Column:
    return pmod(xxhash64("id", lit(salt)), count).cast("int")


def _pseudorandom_choice(choices: Column, salt: str) -> Column:
    options = split(choices, r"\|")
    return get(options, _pseudorandom_index(size(options), salt))


def _fill_placeholders(mask: Column) -> Column:
    def substitute_char(char: Column, index: Column) -> Column:
        cases = (
            when(
                char == placeholder,
                substr(
                    lit(alphabet), _pseudorandom_index(len(alphabet), index) + 1, lit(1)
                ),
            )
            for placeholder, alphabet in _PLACEHOLDER_ALPHABETS.items()
        )
        return coalesce(*cases, char)

    return array_join(transform(split(mask, ""), substitute_char), "")


def _with_check_digits(value: Column) -> Column:
    zeroed = translate(value, "!", "0")
    iban_check_digits = lpad((98 - iban_remainder(zeroed)).cast("string"), 2, "0")
    luhn_check_digit = pmod(-luhn_remainder(extract_digits(zeroed)), 10).cast("string")
    return (
        when(value.contains("!!"), replace(value, lit("!!"), iban_check_digits))
        .when(value.contains("!"), replace(value, lit("!"), luhn_check_digit))
        .otherwise(value)
    )
