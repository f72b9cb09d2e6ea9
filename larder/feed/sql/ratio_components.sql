SELECT * FROM (VALUES
    (1, '脂肪酸比例-多元不飽和(P)'),
    (2, '脂肪酸比例-單元不飽和(M)'),
    (3, '脂肪酸比例-飽和(S)')
) AS components(piece, component)
