"""Operators that turn web pages and raw documents into training data for language models.

=====================  ===========================================================================
``warc``               Write pages to WARC files and read them in parallel splits
``html_text``          Extract the main text from HTML pages
``language``           Identify languages with compression dictionaries
``quality``            Score quality with compression dictionaries
``toxicity``           Score toxicity with a classifier trained by weak supervision
``exact_duplicates``   Find and drop exact duplicates
``near_duplicates``    Find and drop near duplicates by word shingle overlap
``neighbours``         Run nearest neighbour search over embeddings
``bpe``                Encode texts as token ids, and decode them
``packing``            Pack token ids into training sequences
``queries``            Apply each operator to a directory of tables
=====================  ===========================================================================
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
