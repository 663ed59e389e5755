"""Low-level encoders and decoders for binary and text formats that Spark doesn't support natively."""
