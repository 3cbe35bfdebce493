"""Jobs that have reference SQL, by name: (job function, SQL text)."""

from revlens.plans import corpus, ingest, profiling, sampling, scoring, words
from revlens.streaming import ingest as streaming_ingest
from revlens.streaming import scoring as streaming_scoring

WITH_SQL = {
    "augmented_corpus": (corpus.augmented_corpus, corpus.AUGMENTED_CORPUS_SQL),
    "augmented_class_share": (corpus.augmented_class_share, corpus.AUGMENTED_CLASS_SHARE_SQL),
    "labelled_csv_export": (corpus.labelled_csv_export, corpus.LABELLED_CSV_EXPORT_SQL),
    "class_share_by_source": (corpus.class_share_by_source, corpus.CLASS_SHARE_BY_SOURCE_SQL),
    "export_columns_normalized": (corpus.export_columns_normalized, corpus.EXPORT_COLUMNS_NORMALIZED_SQL),
    "union_exports_by_name": (corpus.union_exports_by_name, corpus.UNION_EXPORTS_BY_NAME_SQL),
    "rating_cast_lenient": (corpus.rating_cast_lenient, corpus.RATING_CAST_LENIENT_SQL),
    "complete_reviews": (corpus.complete_reviews, corpus.COMPLETE_REVIEWS_SQL),
    "low_rated_supplements": (corpus.low_rated_supplements, corpus.LOW_RATED_SUPPLEMENTS_SQL),
    "sentiment_labels": (corpus.sentiment_labels, corpus.SENTIMENT_LABELS_SQL),
    "rating_lookup_labels": (corpus.rating_lookup_labels, corpus.RATING_LOOKUP_LABELS_SQL),
    "title_text_rejoin": (corpus.title_text_rejoin, corpus.TITLE_TEXT_REJOIN_SQL),
    "distinct_ratings": (corpus.distinct_ratings, corpus.DISTINCT_RATINGS_SQL),
    "review_preview_head": (corpus.review_preview_head, corpus.REVIEW_PREVIEW_HEAD_SQL),
    "column_profile": (profiling.column_profile, profiling.COLUMN_PROFILE_SQL),
    "missing_value_counts": (profiling.missing_value_counts, profiling.MISSING_VALUE_COUNTS_SQL),
    "rating_summary_stats": (profiling.rating_summary_stats, profiling.RATING_SUMMARY_STATS_SQL),
    "rating_range": (profiling.rating_range, profiling.RATING_RANGE_SQL),
    "rating_counts_by_product": (profiling.rating_counts_by_product, profiling.RATING_COUNTS_BY_PRODUCT_SQL),
    "product_sentiment_share": (profiling.product_sentiment_share, profiling.PRODUCT_SENTIMENT_SHARE_SQL),
    "brand_sentiment_share": (profiling.brand_sentiment_share, profiling.BRAND_SENTIMENT_SHARE_SQL),
    "review_length_by_sentiment": (profiling.review_length_by_sentiment, profiling.REVIEW_LENGTH_BY_SENTIMENT_SQL),
    "monthly_sentiment_trend": (profiling.monthly_sentiment_trend, profiling.MONTHLY_SENTIMENT_TREND_SQL),
    "product_sentiment_turns": (profiling.product_sentiment_turns, profiling.PRODUCT_SENTIMENT_TURNS_SQL),
    "rating_distribution_by_stage": (profiling.rating_distribution_by_stage,
                                     profiling.RATING_DISTRIBUTION_BY_STAGE_SQL),
    "scored_test_rows": (scoring.scored_test_rows, scoring.SCORED_TEST_ROWS_SQL),
    "model_accuracy": (scoring.model_accuracy, scoring.MODEL_ACCURACY_SQL),
    "confusion_cells": (scoring.confusion_cells, scoring.CONFUSION_CELLS_SQL),
    "confusion_matrix_grid": (scoring.confusion_matrix_grid, scoring.CONFUSION_MATRIX_GRID_SQL),
    "classification_report_rows": (scoring.classification_report_rows, scoring.CLASSIFICATION_REPORT_ROWS_SQL),
    "weighted_prf": (scoring.weighted_prf, scoring.WEIGHTED_PRF_SQL),
    "balanced_accuracy": (scoring.balanced_accuracy, scoring.BALANCED_ACCURACY_SQL),
    "model_comparison": (scoring.model_comparison, scoring.MODEL_COMPARISON_SQL),
    "roc_curve_points": (scoring.roc_curve_points, scoring.ROC_CURVE_POINTS_SQL),
    "roc_auc_by_model": (scoring.roc_auc_by_model, scoring.ROC_AUC_BY_MODEL_SQL),
    "score_histogram_bins": (scoring.score_histogram_bins, scoring.SCORE_HISTOGRAM_BINS_SQL),
    "svm_margin_minmax": (scoring.svm_margin_minmax, scoring.SVM_MARGIN_MINMAX_SQL),
    "misclassified_reviews": (scoring.misclassified_reviews, scoring.MISCLASSIFIED_REVIEWS_SQL),
    "accuracy_by_product": (scoring.accuracy_by_product, scoring.ACCURACY_BY_PRODUCT_SQL),
    "review_word_tokens": (words.review_word_tokens, words.REVIEW_WORD_TOKENS_SQL),
    "top_review_words": (words.top_review_words, words.TOP_REVIEW_WORDS_SQL),
    "top_words_by_sentiment": (words.top_words_by_sentiment, words.TOP_WORDS_BY_SENTIMENT_SQL),
    "review_collocations": (words.review_collocations, words.REVIEW_COLLOCATIONS_SQL),
    "word_phrase_ranking": (words.word_phrase_ranking, words.WORD_PHRASE_RANKING_SQL),
    "train_test_assignment": (sampling.train_test_assignment, sampling.TRAIN_TEST_ASSIGNMENT_SQL),
    "repeated_text_groups": (sampling.repeated_text_groups, sampling.REPEATED_TEXT_GROUPS_SQL),
    "duplicate_review_report": (sampling.duplicate_review_report, sampling.DUPLICATE_REVIEW_REPORT_SQL),
    "review_ingest_quarantine": (ingest.review_ingest_quarantine, ingest.REVIEW_INGEST_QUARANTINE_SQL),
    "review_store_upsert": (ingest.review_store_upsert, ingest.REVIEW_STORE_UPSERT_SQL),
    "incremental_review_ingest": (streaming_ingest.incremental_review_ingest,
                                  streaming_ingest.INCREMENTAL_REVIEW_INGEST_SQL),
    "streaming_rating_counts": (streaming_ingest.streaming_rating_counts,
                                streaming_ingest.STREAMING_RATING_COUNTS_SQL),
    "stream_review_scoring": (streaming_scoring.stream_review_scoring, streaming_scoring.STREAM_REVIEW_SCORING_SQL),
}
