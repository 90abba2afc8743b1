"""Readers and writers: CSV, LIBSVM, TFRecord, event logs, DICOM and request bodies."""
