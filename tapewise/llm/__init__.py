"""Text corpus preprocessing for language model training.

======================  ==============================================================================
``language``            Language identification with a sparse linear model on character n-grams
``outliers``            Quality rules and robust outlier detection per language and source
``cotraining``          Semi-supervised quality classification with two-view co-training
``minhash``             Near-duplicate detection for documents
``cross_polytope``      Near-duplicate detection for embeddings
``recompression``       Duplicate word sequence detection
``suffix_sort``         Duplicate byte sequence detection
``mixing``              Resampling sources to target weights
``packing``             Token sequence packing to reduce padding
``chat``, ``template``  Conversation rendering with loss masks
``sentence_pieces``     Encoding and decoding with a SentencePiece vocabulary
``prefix_trie``         Shared conversation prefixes
``hard_negatives``      Triplet mining from labelled embeddings for contrastive training
======================  ==============================================================================

The remaining modules are shared utilities. A *word* is a maximal run of characters other than ASCII whitespace
(space and the control characters from tab to carriage return). Nothing outside this package imports it.
"""
