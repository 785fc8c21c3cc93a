-- uses: both_matrices, multiome_pair, paired_features
-- Both paired matrices with their zeros spelled out.
SELECT sample_id, barcode, modality, feature, coalesce(value, 0) AS value
FROM multiome_pair
JOIN paired_features USING (sample_id)
LEFT JOIN both_matrices USING (sample_id, barcode, modality, feature)
