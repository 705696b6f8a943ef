"""Preparing text corpora for language-model training: filtering,
de-duplication, mixing, packing, token counts, chat formatting and exact
vector search, each as a Spark job over whole tables."""
