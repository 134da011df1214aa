"""Default licence texts and notices for licence scanning, keyed by SPDX identifier."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode

from tabmill.sources.tables import literal_table

# Spelling variants in licence texts, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}

# Aliases used for each licence in one-line notices.
_LICENCE_NAMES = {
    "0BSD": ["Zero-Clause BSD"],
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPLv3",
    ],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    ],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GNU GPL v2",
        "GPLv2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GNU GPL v3",
        "GPLv3",
    ],
    "ISC": [],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": [],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
    "Zlib": [],
}
# Prefixes and licence name templates that are combined to generate one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "SPDX-License-Identifier:",
)
_NAME_TEMPLATES = ("{}", "the {}", "the {} License", "a {} License")
_RIGHTS_RESERVED = "All rights reserved."

# Output of ``licence_digests`` for the official texts of the long licences. Recompute these whenever the
# canonical form changes.
_FULL_TEXT_DIGESTS = {
    "Apache-2.0": "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    "Artistic-1.0-Perl": "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    "CC0-1.0": "adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf",
    "GFDL-1.2": "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    "GFDL-1.3": "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    "GPL-1.0": "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926",
    "GPL-2.0": "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367",
    "GPL-3.0": "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
    "LGPL-2.0": "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    "LGPL-2.1": "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    "LGPL-3.0": "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    "MPL-1.1": "53c8158fd9e5836e06dd3720254f8992253d1b60fdcc6326be976d618adef4f3",
    "MPL-2.0": "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",
}
# Digests of copies that end at "END OF TERMS AND CONDITIONS", omitting the appendix on how to apply the licence.
_TERMS_DIGESTS = {
    "Apache-2.0": "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    "GPL-1.0": "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911",
    "GPL-2.0": "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370",
    "GPL-3.0": "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
    "LGPL-2.0": "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    "LGPL-2.1": "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
}


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in full licences, file headers and one-line notices.

    Each row has a ``licence`` and either its ``text`` or its ``digest``.
    """
    rows = [("LicenseRef-All-Rights-Reserved", _RIGHTS_RESERVED)]
    for file in (resources.files("tabmill.llm") / "licence_texts").iterdir():
        licence, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        titles = (
            "",
            f"{licence} License",
            f"The {licence} License",
            f"The {licence} License ({licence})",
        )
        rows += [
            (licence, f"{title}\n{reserved}\n{text}")
            for title in titles
            for reserved in ("", _RIGHTS_RESERVED)
        ]
    for licence, aliases in _LICENCE_NAMES.items():
        name_variants = [
            template.format(name)
            for name in (licence, *aliases)
            for template in _NAME_TEMPLATES
        ]
        rows += [
            (licence, f"{prefix} {name}")
            for prefix in _NOTICE_PREFIXES
            for name in name_variants
        ]
    texts = [(licence, text, None) for licence, text in rows]
    digests = [
        (licence, None, digest)
        for licence, digest in (*_FULL_TEXT_DIGESTS.items(), *_TERMS_DIGESTS.items())
    ]
    return literal_table(
        spark, texts + digests, "licence string, text string, digest string"
    )


def read_licences(spark: SparkSession, licence_dir: str) -> DataFrame:
    """Read a directory of licence files, such as the SPDX list, into one row of ``licence`` and ``text`` per file.

    ``licence`` is the file name without its ``.txt`` extension.
    """
    licence = url_decode(
        regexp_replace(
            replace("_metadata.file_name", lit("+"), lit("%2B")), r"\.txt$", ""
        )
    )
    return spark.read.text(licence_dir, wholetext=True).select(
        licence.alias("licence"), col("value").alias("text")
    )
