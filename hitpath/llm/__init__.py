"""Operators that prepare text for training language models.

Each module holds one operator, working on any DataFrame that has the columns
it names, and the job that applies it to a folder of tables:

- ``secret_scan``      credentials in texts, judged by who else holds them
- ``vector_search``    exact nearest vectors by inner product
- ``personal_data``    personal data found by patterns and a segment model
- ``web_archive``      compressed WARC archives, written and read back
- ``near_duplicates``  groups of near-identical texts
- ``contamination``    benchmark questions inside training texts
- ``byte_pairs``       byte-level BPE encoding and decoding
- ``language``         language identification
- ``chat_format``      conversations as training text with a loss mask
- ``licenses``         licences named or quoted in texts
- ``collocations``     frequent phrases whose words belong together
- ``manifest``         Merkle manifests of datasets, and checks of copies against them
- ``prefix_tokens``    BPE encoding and decoding with a tokenizer file

Nothing else in the library depends on this package.
"""
