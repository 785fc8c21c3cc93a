-- uses: both_matrices, multiome_pair
SELECT DISTINCT sample_id, modality, feature
FROM both_matrices JOIN multiome_pair USING (sample_id, barcode)
