"""DataFrame operators that handle data skew, where one key holds a large share of the rows."""
