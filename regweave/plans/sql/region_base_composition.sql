-- uses: padded_fasta
SELECT peak,
       length(regexp_replace(sequence, '[^Aa]+', '', 'g')) AS n_a,
       length(regexp_replace(sequence, '[^Cc]+', '', 'g')) AS n_c,
       length(regexp_replace(sequence, '[^Gg]+', '', 'g')) AS n_g,
       length(regexp_replace(sequence, '[^Tt]+', '', 'g')) AS n_t,
       length(regexp_replace(sequence, '[ACGTacgt]+', '', 'g')) AS n_other,
       (n_c + n_g) / nullif(n_a + n_c + n_g + n_t, 0) AS gc_share,
       regexp_replace(sequence[1001:-1001], '[a-z]', 'N', 'g') AS masked_core,
       length(regexp_replace(sequence[1001:-1001], '[^a-z]+', '', 'g')) AS n_masked
FROM padded_fasta
