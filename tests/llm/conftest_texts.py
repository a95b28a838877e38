"""Odd texts that several tests encode, scan and group."""

# Made up for the tests: odd white space, special tokens as text, long words,
# composed and combining accents, and the empty cases.
ODD_TEXTS = [None, "", " ", "  ", "a  b", "a   b", "a \n b", " \n\n  x", "x  ", "x |y| z", "|", "a|", "a\x00b c",
             "<|endoftext|> a<|endoftext|>b", "éé ΑΣ Σ.", "I'll  we've 1 2 345 ..!!",
             "\t\t x", " \x1c y", "a" * 3000, "日本語 テスト x", "One,two.Three, four."]
