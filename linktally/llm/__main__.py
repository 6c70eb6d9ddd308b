"""Command-line interface for the corpus jobs: ``python -m linktally.llm --help``."""

from linktally.__main__ import main
from linktally.llm import (
    decontamination,
    fill_in_middle,
    html_extraction,
    language_id,
    lexical_index,
    lexical_search,
    license_scan,
    mixing,
    packing,
    secret_scan,
    simhash_dedup,
    substring_dedup,
    token_files,
    top_k,
)

JOB_MODULES = (
    *(html_extraction, language_id, license_scan, secret_scan),
    *(substring_dedup, simhash_dedup, decontamination, mixing),
    *(fill_in_middle, token_files, packing, top_k, lexical_search, lexical_index),
)

if __name__ == "__main__":
    main(modules=JOB_MODULES)
