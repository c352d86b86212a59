"""Preparation of text corpora for language-model training.

Every module holds one operator on a table of documents:

* ``language``   - language identification by segmentation-marginalised unigrams.
* ``simhash``    - near-duplicate groups of SimHash fingerprints.
* ``quality``    - quality scores from a regularised quadratic discriminant.
* ``digest``     - quartile bucket digests and their likeness.
* ``pieces``     - SentencePiece encoding with source offsets, and decoding.
* ``rules``      - quality rules as one native Spark projection.
* ``lm``         - n-gram language-model scores by a backoff automaton.
* ``packing``    - packing of token sequences into training windows.
* ``spans``      - removal of passages repeated anywhere in the corpus.
* ``licenses``   - licence notices found by bigram likeness to templates.
* ``alignment``  - linked tokens of two tokenizers, by common ends of bytes.
* ``mixing``     - mixes of sources to target weights, by blocks of words.
* ``centroids``  - clusters of vectors by Orchard's neighbour search.

``jobs`` applies each of them to the tables of a folder; ``batches`` and
``components`` are helpers.
"""
