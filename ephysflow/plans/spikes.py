"""Spike and trial analytics jobs over a folder of lab tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ephysflow.operators import correlations, responses, session_checks
from ephysflow.operators import spikes as ops
from ephysflow.sources.tables import interval_tables, read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def spike_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean spike table: distinct spikes of known units in integer microseconds."""
    clean, _ = ops.spike_ingest(_t(spark, root, "spike_events"), _t(spark, root, "probe_units"))
    return clean


def align_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Spikes paired with every behavior trial whose onset window holds them."""
    return ops.align_spikes(_t(spark, root, "spike_events"), _t(spark, root, "task_trials"))


def trial_psth(spark: SparkSession, root: str) -> DataFrame:
    """Spike counts and rates per unit in 50 ms bins around stimulus onset."""
    return ops.trial_psth(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"),
                          _t(spark, root, "task_trials"))


def psth_by_condition(spark: SparkSession, root: str) -> DataFrame:
    """Trial PSTH per unit split by stimulus modality, target and response."""
    return ops.psth_by_condition(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"),
                                 _t(spark, root, "task_trials"))


def opto_tagged_units(spark: SparkSession, root: str) -> DataFrame:
    """Per QC unit and opto block, whether light drives the unit well above its firing rate."""
    return ops.opto_tagged_units(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"),
                                 _t(spark, root, "opto_trials"))


def opto_first_spike_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per QC unit and opto block, responding trials and first-spike latency after light onset."""
    return ops.opto_first_spike_latency(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"),
                                        _t(spark, root, "opto_trials"))


def probe_unit_yield(spark: SparkSession, root: str) -> DataFrame:
    """Per session and probe, units and QC units with their structures and channel span."""
    return ops.probe_unit_yield(_t(spark, root, "probe_units"))


def opto_raster(spark: SparkSession, root: str) -> DataFrame:
    """QC units' spikes aligned to the opto trials aimed at their probe."""
    return ops.opto_raster(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"),
                           _t(spark, root, "opto_trials"))


def opto_psth(spark: SparkSession, root: str) -> DataFrame:
    """Opto-tagging PSTH per QC unit, block, pulse duration and 10 ms bin."""
    return ops.opto_psth(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"),
                         _t(spark, root, "opto_trials"))


def filter_units(spark: SparkSession, root: str) -> DataFrame:
    """QC-passing visual-cortex units on channels 100..300."""
    return ops.filter_units(_t(spark, root, "probe_units"))


def filter_trials(spark: SparkSession, root: str) -> DataFrame:
    """Visual-stimulus trials in the visual context."""
    return ops.filter_trials(_t(spark, root, "task_trials"))


def extract_times(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, the sorted spike times between 1000 s and 1100 s."""
    return ops.extract_times(_t(spark, root, "spike_events"))


def opto_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the distinct light-pulse durations."""
    return ops.opto_durations(_t(spark, root, "opto_trials"))


def opto_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Per session and opto block: span, trial count, locations."""
    return ops.opto_conditions(_t(spark, root, "opto_trials"))


def frame_times(spark: SparkSession, root: str) -> DataFrame:
    """Opto onset frames mapped to display clock times."""
    return ops.frame_times(_t(spark, root, "opto_trials"), _t(spark, root, "sync_frames"))


def onset_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per session, mean delay of sync-recorded opto onsets after frame onsets."""
    return ops.onset_latency(_t(spark, root, "opto_trials"), _t(spark, root, "sync_frames"))


def response_delta(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, the rate in a fixed window minus its overall firing rate."""
    return ops.response_delta(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"))


def spike_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Population spike counts per probe in one-second bins, empty bins included."""
    return ops.spike_histogram(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"))


def metric_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Per probe, 20-bin histograms of five unit quality metrics."""
    return ops.metric_histograms(_t(spark, root, "probe_units"))


def unit_spike_trains(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's spike times as one sorted array."""
    return ops.unit_spike_trains(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"))


def session_qc_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session, unit table against spike table."""
    return ops.session_qc_summary(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"))


def structure_unit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per brain structure: units, QC units and mean firing rate."""
    return ops.structure_unit_summary(_t(spark, root, "probe_units"))


def unit_isi_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, refractory-period violations recomputed from spikes, beside the stored ratio."""
    return ops.unit_isi_violations(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"))


def structure_psth(spark: SparkSession, root: str) -> DataFrame:
    """Population response per brain structure around visual stimulus onset."""
    return ops.structure_psth(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"),
                              _t(spark, root, "task_trials"))


def channel_range_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Population spike counts per probe and second for the units on channels 0..200."""
    return ops.spike_histogram(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"), channels=(0, 200))


def unit_presence_by_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Per unit and stimulus epoch, spike count and rate."""
    return ops.unit_presence_by_epoch(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"),
                                      _t(spark, root, "stim_epochs"))


def noise_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of QC units of a session, how they vary together while the stimulus stays the same."""
    return correlations.noise_correlations(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"),
                                           _t(spark, root, "task_trials"))


def read_intervals(spark: SparkSession, root: str, pattern: str = "") -> DataFrame:
    """All interval tables of every session whose name contains a text, as one long table."""
    return interval_tables(_t(spark, root, "task_trials"), _t(spark, root, "opto_trials"), _t(spark, root, "stim_epochs"),
                           pattern)


def responsive_units(spark: SparkSession, root: str) -> DataFrame:
    """Per QC unit, whether its firing changes at visual stimulus onset."""
    return responses.responsive_units(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"),
                                      _t(spark, root, "task_trials"))


def modality_decoding(spark: SparkSession, root: str) -> DataFrame:
    """Per session and brain structure, how well its units tell visual from auditory trials."""
    return responses.modality_decoding(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"),
                                       _t(spark, root, "task_trials"))


def duplicate_units(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of units on one probe that fire at the same moments."""
    return responses.duplicate_units(_t(spark, root, "probe_units"), _t(spark, root, "spike_events"))


def frame_clock_check(spark: SparkSession, root: str) -> DataFrame:
    """Per session, dropped display frames and light pulses that can't be aligned."""
    return session_checks.frame_clock_check(_t(spark, root, "sync_frames"), _t(spark, root, "opto_trials"))


def context_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per session, how well the mouse responds to the visual target in its context only."""
    return session_checks.context_performance(_t(spark, root, "task_trials"))
