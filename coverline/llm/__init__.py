"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

``quality``          Quality filters with thresholds calibrated to bound the false rejection rate.
``near_duplicates``  Exact Jaccard self-join on word shingles, and clustering of the matched pairs.
``repeats``          Deduplication of long repeated passages.
``language``         Language identification with a byte-level recurrent network.
``licenses``         Licence notice detection using patience alignment against templates.
``bpe``              Byte-level BPE encoding and decoding.
``privacy``          Masking of PII and terms that disclose it.
``main_text``        Main content extraction from web pages.
``sharding``         Stable, weighted shard assignment.
``contamination``    Detection of benchmark items leaked into documents.
``filter_audit``     Audit of what each filter removes under every filter ordering.
``collocations``     Detection of frequent phrases with strongly associated words.
``packing``          Packing into fixed-length training sequences with little padding.
``jobs``             Jobs that run these steps on the tables in a data directory.
"""
