-- uses: regulon_activity
SELECT * EXCLUDE (modality) FROM regulon_activity WHERE modality = 'RNA'
