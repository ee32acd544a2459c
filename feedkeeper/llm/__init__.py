"""Corpus preparation for language-model training, as Spark jobs.

One module per operator.  Each offers a general function over any table of texts and a
thin job ``(spark, tables_dir)`` that applies it to the whole landed table:

* ``quality``       -- rule ledger: failure bits, measurements, versioned policies
* ``mixing``        -- token budgets down a domain-language-source tree
* ``decontaminate`` -- benchmark items found inside documents
* ``near_copies``   -- SimHash fingerprints linked at a few differing bits
* ``main_text``     -- article text of web pages by paths their host agrees on
* ``token_files``   -- word-aligned packed token ids
* ``secrets``       -- credential findings with learned false-positive removal
* ``web_archives``  -- WARC files rewritten to one gzip member per record
* ``language_model``-- smoothed n-gram scores from a backoff automaton
* ``shared_lines``  -- lines repeated across documents, as keep bitmaps
* ``periodic_runs`` -- stretches of words that repeat with a period, found and collapsed
* ``quality_classifier`` -- learned word and subword vectors that score a text's quality
* ``prefix_trie``   -- beginnings that conversations share, and the words this saves
"""
