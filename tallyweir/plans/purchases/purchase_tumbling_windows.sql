SELECT * FROM purchase_sliding_windows WHERE epoch(window_start) % 2 = 0
