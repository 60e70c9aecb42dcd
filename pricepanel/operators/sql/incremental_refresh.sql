SELECT ticker, asset_class, bar_time, open, high, low, close, volume, batch_seq FROM raw
