SELECT id, ticker, price, volume, created_at FROM stock_archive
